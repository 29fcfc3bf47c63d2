-- Incidents per locality and weather condition.
WITH
-- include: _export_ctes
result AS (
SELECT locality, weather, count(*) AS incident_count
FROM ingested WHERE locality IS NOT NULL AND weather IS NOT NULL GROUP BY locality, weather
)
SELECT * FROM result
