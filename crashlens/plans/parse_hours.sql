-- The hour of each row's raw time text.
WITH
-- include: _export_ctes
result AS (
SELECT file_id, line_no, incident_time, hour FROM hours
)
SELECT * FROM result
