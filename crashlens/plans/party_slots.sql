-- One row per filled party slot with cleaned type and weight.
WITH
-- include: _export_ctes
result AS (
SELECT file_id, line_no, CAST(slot AS INTEGER) AS slot, party_type, vehicle_type, quantity,
       CAST(weight AS BIGINT) AS weight
FROM slots
)
SELECT * FROM result
