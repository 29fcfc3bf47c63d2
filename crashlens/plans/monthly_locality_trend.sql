-- Current incidents per month of occurrence and locality.
WITH
-- include: _feed_ctes
result AS (
SELECT month, locality, incident_count, incident_count / sum(incident_count) OVER (PARTITION BY month) AS share
FROM (SELECT CAST(date_trunc('month', occurred_at) AS DATE) AS month, locality, count(*) AS incident_count
      FROM current_incidents WHERE occurred_at IS NOT NULL AND locality IS NOT NULL GROUP BY 1, 2)
)
SELECT * FROM result
