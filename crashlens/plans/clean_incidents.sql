-- Rows with a valid clock hour and a positive total of involved parties.
WITH
-- include: _export_ctes
result AS (
SELECT file_id, line_no, incident_date, incident_time, locality, total_involved, hour FROM clean
)
SELECT * FROM result
