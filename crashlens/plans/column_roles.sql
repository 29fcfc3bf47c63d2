-- The role of every header column of every file.
WITH
-- include: _export_ctes
result AS (
SELECT file_id, CAST(pos AS INTEGER) AS position, name AS header, role, CAST(slot AS INTEGER) AS slot
FROM col_slots
)
SELECT * FROM result
