-- Per landed file: header width and row counts.
WITH
-- include: _export_ctes
result AS (
SELECT f.file_id, CAST(l.column_count AS INTEGER) AS column_count,
       coalesce((SELECT count(*) FROM ingested i WHERE i.file_id = f.file_id), 0) AS data_rows,
       coalesce((SELECT count(*) FROM clean c WHERE c.file_id = f.file_id), 0) AS clean_rows,
       coalesce((SELECT count(*) FROM classified m WHERE m.file_id = f.file_id AND m.status IS NOT NULL), 0) AS skipped_lines
FROM export_files f LEFT JOIN layouts l ON f.file_id = l.file_id
)
SELECT * FROM result
