-- Clean incidents and parties per locality and hour.
WITH
-- include: _export_ctes
result AS (
SELECT locality, hour, count(*) AS incident_count, sum(total_involved) AS total_involved
FROM clean WHERE locality IS NOT NULL GROUP BY locality, hour
)
SELECT * FROM result
