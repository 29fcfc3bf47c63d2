-- Live vehicle-type report over current incidents.
WITH
-- include: _feed_ctes
result AS (
SELECT regexp_replace(party_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS vehicle_type,
       CAST(sum(as_long) AS BIGINT) AS unit_count
FROM party_parsed WHERE party_type IS NOT NULL GROUP BY 1
)
SELECT * FROM result
