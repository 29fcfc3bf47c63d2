-- The first ten clean rows by file and line.
WITH
-- include: _export_ctes
result AS (
SELECT file_id, line_no, incident_date, incident_time, locality, total_involved
FROM clean ORDER BY file_id, line_no LIMIT 10
)
SELECT * FROM result
