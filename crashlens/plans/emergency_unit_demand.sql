-- Units busy in a locality when each incident happens, and how many cover 95% of them, by hour of day.
WITH
-- include: _feed_ctes
known AS (
  SELECT incident_code, occurred_at,
         lower(regexp_replace(locality, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS locality
  FROM current_incidents WHERE occurred_at IS NOT NULL AND locality IS NOT NULL
),
loads AS (
  SELECT a.incident_code, a.locality, CAST(hour(a.occurred_at) AS INTEGER) AS hour, count(*) AS load
  FROM known a JOIN known b ON a.locality = b.locality
   AND b.occurred_at <= a.occurred_at AND b.occurred_at + INTERVAL 60 MINUTE > a.occurred_at
  GROUP BY 1, 2, 3
)
SELECT locality, hour, count(*) AS incident_count, max(load) AS peak_load, quantile_disc(load, 0.95) AS units_needed
FROM loads GROUP BY 1, 2
