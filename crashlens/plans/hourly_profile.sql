-- Clean incidents per hour of day, all 24 hours.
WITH
-- include: _export_ctes
result AS (
SELECT CAST(g.hour AS INTEGER) AS hour, coalesce(c.n, 0) AS incident_count, coalesce(c.total, 0.0) AS total_involved,
       coalesce(c.n, 0) / nullif((SELECT count(*) FROM clean), 0) AS share
FROM (SELECT unnest(range(24)) AS hour) g
LEFT JOIN (SELECT hour, count(*) AS n, sum(total_involved) AS total FROM clean GROUP BY hour) c ON g.hour = c.hour
)
SELECT * FROM result
