-- Live weather report over current incidents.
WITH
-- include: _feed_ctes
result AS (
SELECT weather, count(*) AS incident_count FROM current_incidents WHERE weather IS NOT NULL GROUP BY weather
)
SELECT * FROM result
