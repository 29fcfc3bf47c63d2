-- The three reports as one ranked table.
WITH
-- include: _export_ctes
result AS (
SELECT 'locality' AS report, CAST(row_number() OVER (ORDER BY incident_count DESC, locality) AS INTEGER) AS rank,
       locality AS group_value, incident_count, total_involved AS amount
FROM (SELECT i.locality, count(*) AS incident_count, CAST(sum(t.total_count) AS BIGINT) AS total_involved
      FROM ingested i JOIN row_totals t ON i.file_id = t.file_id AND i.line_no = t.line_no
      WHERE i.locality IS NOT NULL GROUP BY i.locality)
UNION ALL
SELECT 'vehicle', CAST(row_number() OVER (ORDER BY unit_count DESC, vehicle_type) AS INTEGER),
       vehicle_type, CAST(NULL AS BIGINT), unit_count
FROM (SELECT vehicle_type, CAST(sum(weight) AS BIGINT) AS unit_count FROM slots GROUP BY vehicle_type)
UNION ALL
SELECT 'weather', CAST(row_number() OVER (ORDER BY incident_count DESC, weather) AS INTEGER),
       weather, incident_count, CAST(NULL AS BIGINT)
FROM (SELECT weather, count(*) AS incident_count FROM ingested WHERE weather IS NOT NULL GROUP BY weather)
)
SELECT * FROM result
