-- Incidents and whole involved-party totals per exact locality label.
WITH
-- include: _export_ctes
result AS (
SELECT i.locality, count(*) AS incident_count, CAST(sum(t.total_count) AS BIGINT) AS total_involved
FROM ingested i JOIN row_totals t ON i.file_id = t.file_id AND i.line_no = t.line_no
WHERE i.locality IS NOT NULL
GROUP BY i.locality
)
SELECT * FROM result
ORDER BY incident_count DESC, locality
