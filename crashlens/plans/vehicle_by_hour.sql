-- Party weights and slots per vehicle type and hour.
WITH
-- include: _export_ctes
result AS (
SELECT s.vehicle_type, h.hour, CAST(sum(s.weight) AS BIGINT) AS unit_count, count(*) AS slots
FROM slots s JOIN hours h ON s.file_id = h.file_id AND s.line_no = h.line_no
WHERE h.hour IS NOT NULL GROUP BY s.vehicle_type, h.hour
)
SELECT * FROM result
