-- Summed party weights per cleaned vehicle type.
WITH
-- include: _export_ctes
result AS (
SELECT vehicle_type, CAST(sum(weight) AS BIGINT) AS unit_count
FROM slots GROUP BY vehicle_type
)
SELECT * FROM result
ORDER BY unit_count DESC, vehicle_type
