-- True range of each clustering feature.
WITH
-- include: _export_ctes
result AS (
SELECT 'hour' AS feature, CAST(min(hour) AS DOUBLE) AS min_value, CAST(max(hour) AS DOUBLE) AS max_value, count(*) AS rows FROM clean
UNION ALL
SELECT 'total_involved', min(total_involved), max(total_involved), count(*) FROM clean
)
SELECT * FROM result
