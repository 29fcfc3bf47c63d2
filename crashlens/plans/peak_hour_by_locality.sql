-- The busiest hour of each locality, ties to the earliest.
WITH
-- include: _export_ctes
result AS (
SELECT locality, hour AS peak_hour, incident_count AS peak_count, CAST(total AS BIGINT) AS incident_count
FROM (SELECT locality, hour, incident_count,
             sum(incident_count) OVER (PARTITION BY locality) AS total,
             row_number() OVER (PARTITION BY locality ORDER BY incident_count DESC, hour) AS pick
      FROM (SELECT locality, hour, count(*) AS incident_count FROM clean WHERE locality IS NOT NULL GROUP BY locality, hour))
WHERE pick = 1
)
SELECT * FROM result
