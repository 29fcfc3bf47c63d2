-- Hours with at least 2 incidents in a locality and over 3 times the mean of that hour on the 28 days before.
WITH
-- include: _feed_ctes
hours AS (
  SELECT date_trunc('hour', occurred_at) AS window_start,
         lower(regexp_replace(locality, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS locality,
         count(*) AS incident_count
  FROM current_incidents WHERE occurred_at IS NOT NULL AND locality IS NOT NULL GROUP BY 1, 2
),
compared AS (
  SELECT a.window_start, a.locality, a.incident_count, coalesce(sum(b.incident_count), 0) / 28.0::DOUBLE AS expected
  FROM hours a LEFT JOIN hours b
    ON a.locality = b.locality AND hour(a.window_start) = hour(b.window_start)
   AND date_diff('day', b.window_start, a.window_start) BETWEEN 1 AND 28
  GROUP BY 1, 2, 3
),
result AS (
SELECT * FROM compared
WHERE incident_count >= 2 AND incident_count > 3 * expected
  AND CAST(window_start AS DATE) >= (SELECT CAST(min(window_start) AS DATE) + 28 FROM hours)
)
SELECT * FROM result
