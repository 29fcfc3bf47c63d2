-- Distinct feature points with multiplicities.
WITH
-- include: _export_ctes
result AS (
SELECT p.hour, p.total_involved, (p.hour - s.hm) / s.hs AS hour_z, (p.total_involved - s.tm) / s.ts AS total_z, p.weight
FROM (SELECT hour, total_involved, count(*) AS weight FROM clean GROUP BY hour, total_involved) p,
     (SELECT avg(hour) AS hm,
             CASE WHEN coalesce(stddev_pop(hour), 0) = 0 THEN 1.0 ELSE stddev_pop(hour) END AS hs,
             avg(total_involved) AS tm,
             CASE WHEN coalesce(stddev_pop(total_involved), 0) = 0 THEN 1.0 ELSE stddev_pop(total_involved) END AS ts
      FROM clean) s
)
SELECT * FROM result
