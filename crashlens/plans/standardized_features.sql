-- z-scores of both features for every clean row.
WITH
-- include: _export_ctes
result AS (
SELECT c.file_id, c.line_no, c.hour, c.total_involved,
       (c.hour - s.hm) / s.hs AS hour_z, (c.total_involved - s.tm) / s.ts AS total_z
FROM clean c, (SELECT avg(hour) AS hm,
                      CASE WHEN coalesce(stddev_pop(hour), 0) = 0 THEN 1.0 ELSE stddev_pop(hour) END AS hs,
                      avg(total_involved) AS tm,
                      CASE WHEN coalesce(stddev_pop(total_involved), 0) = 0 THEN 1.0 ELSE stddev_pop(total_involved) END AS ts
               FROM clean) s
)
SELECT * FROM result
