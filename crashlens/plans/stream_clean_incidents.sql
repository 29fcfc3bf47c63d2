-- Clean current feed incidents.
WITH
-- include: _feed_ctes
result AS (
SELECT c.incident_code, c.occurred_at, c.locality, CAST(hour(c.occurred_at) AS INTEGER) AS hour, t.total_double AS total_involved
FROM current_incidents c JOIN incident_totals t USING (incident_code)
WHERE c.occurred_at IS NOT NULL AND t.total_double > 0
)
SELECT * FROM result
