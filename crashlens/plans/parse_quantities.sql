-- Every raw quantity field with its decimal value and whole count.
WITH
-- include: _export_ctes
result AS (
SELECT file_id, line_no, CAST(slot AS INTEGER) AS slot, raw, as_double, as_long FROM quantities
)
SELECT * FROM result
