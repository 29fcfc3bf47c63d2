-- Layout check per landed file.
WITH
-- include: _export_ctes
result AS (
SELECT f.file_id, f.file_name, l.sep AS separator, CAST(l.column_count AS INTEGER) AS column_count,
       CAST(coalesce(len(l.type_pos), 0) AS INTEGER) AS type_columns,
       CAST(coalesce(len(l.qty_pos), 0) AS INTEGER) AS quantity_columns,
       coalesce(l.has_time, false) AS has_time, coalesce(l.has_locality, false) AS has_locality,
       coalesce(l.has_weather, false) AS has_weather,
       coalesce(l.has_time AND len(l.qty_pos) > 0, false) AS usable_for_clustering
FROM export_files f LEFT JOIN layouts l ON f.file_id = l.file_id
)
SELECT * FROM result
