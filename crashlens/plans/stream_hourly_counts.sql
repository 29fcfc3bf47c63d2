-- Incidents per locality in hourly windows of occurrence.
WITH
-- include: _feed_ctes
result AS (
SELECT date_trunc('hour', c.occurred_at) AS window_start, date_trunc('hour', c.occurred_at) + INTERVAL 1 HOUR AS window_end,
       c.locality, count(*) AS incident_count, CAST(sum(t.total_count) AS BIGINT) AS total_involved
FROM current_incidents c JOIN incident_totals t USING (incident_code)
WHERE c.occurred_at IS NOT NULL AND c.locality IS NOT NULL GROUP BY 1, 2, 3
)
SELECT * FROM result
