-- Export lines the ingest skips, with the reason.
WITH
-- include: _export_ctes
result AS (
SELECT file_id, line_no, status AS reason,
       CASE WHEN text <> '' THEN CAST(len(fields) AS INTEGER) END AS field_count,
       CAST(column_count AS INTEGER) AS header_fields, line
FROM classified WHERE status IS NOT NULL
)
SELECT * FROM result
