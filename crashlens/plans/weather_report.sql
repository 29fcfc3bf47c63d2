-- Incidents per exact weather label.
WITH
-- include: _export_ctes
result AS (
SELECT weather, count(*) AS incident_count
FROM ingested WHERE weather IS NOT NULL GROUP BY weather
)
SELECT * FROM result
ORDER BY incident_count DESC, weather
