-- Distinct exact labels per report.
WITH
-- include: _export_ctes
result AS (
SELECT (SELECT count(DISTINCT locality) FROM ingested) AS localities,
       (SELECT count(DISTINCT vehicle_type) FROM slots) AS vehicle_types,
       (SELECT count(DISTINCT weather) FROM ingested) AS weather_values
)
SELECT * FROM result
