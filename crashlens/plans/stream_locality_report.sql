-- Live locality report over current incidents.
WITH
-- include: _feed_ctes
result AS (
SELECT c.locality, count(*) AS incident_count, CAST(sum(t.total_count) AS BIGINT) AS total_involved
FROM current_incidents c JOIN incident_totals t USING (incident_code)
WHERE c.locality IS NOT NULL GROUP BY c.locality
)
SELECT * FROM result
