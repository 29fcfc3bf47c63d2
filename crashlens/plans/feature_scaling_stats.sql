-- Mean, population deviation and scale per feature.
WITH
-- include: _export_ctes
result AS (
SELECT 'hour' AS feature, avg(hour) AS mean, stddev_pop(hour) AS std,
       CASE WHEN coalesce(stddev_pop(hour), 0) = 0 THEN 1.0 ELSE stddev_pop(hour) END AS scale FROM clean
UNION ALL
SELECT 'total_involved', avg(total_involved), stddev_pop(total_involved),
       CASE WHEN coalesce(stddev_pop(total_involved), 0) = 0 THEN 1.0 ELSE stddev_pop(total_involved) END FROM clean
)
SELECT * FROM result
