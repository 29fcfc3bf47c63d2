-- The current incidents and three reports of the feed as one table of entries.
WITH
-- include: _feed_ctes
result AS (
SELECT 'incident' AS section, incident_code AS entry, feed_seq, versions, CAST(NULL AS BIGINT) AS incident_count,
       CAST(NULL AS BIGINT) AS amount
FROM current_incidents
UNION ALL
SELECT 'locality', c.locality, NULL, NULL, count(*), CAST(sum(t.total_count) AS BIGINT)
FROM current_incidents c JOIN incident_totals t USING (incident_code) WHERE c.locality IS NOT NULL GROUP BY c.locality
UNION ALL
SELECT 'vehicle', regexp_replace(party_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS label,
       NULL, NULL, NULL, CAST(sum(as_long) AS BIGINT)
FROM party_parsed WHERE party_type IS NOT NULL GROUP BY label
UNION ALL
SELECT 'weather', weather, NULL, NULL, count(*), NULL
FROM current_incidents WHERE weather IS NOT NULL GROUP BY weather
)
SELECT * FROM result
