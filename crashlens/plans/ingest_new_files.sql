-- Incremental ingest up to the last landing time equals the full ingest.
WITH
-- include: _export_ctes
SELECT file_id, line_no, incident_date, incident_time, locality, weather, party_types, quantities
FROM ingested
