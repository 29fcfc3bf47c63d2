-- Shared steps of the reference SQL over incident_feed: distinct messages,
-- the current version of every incident and its parsed parties.
msgs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_seq) AS copy FROM incident_feed) WHERE copy = 1
),
current_incidents AS (
  SELECT incident_code, feed_seq, occurred_at, received_at, locality, incident_type, parties, weather, remarks, versions
  FROM (SELECT *, count(*) OVER (PARTITION BY incident_code) AS versions,
               row_number() OVER (PARTITION BY incident_code ORDER BY received_at DESC, feed_seq DESC) AS pick
        FROM msgs)
  WHERE pick = 1
),
party_rows AS (
  SELECT incident_code, p.party_type AS party_type, p.quantity AS quantity,
         regexp_replace(p.quantity, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS trimmed
  FROM (SELECT incident_code, unnest(parties) AS p FROM current_incidents)
),
party_parsed AS (
  SELECT *, CAST(trunc(as_double) AS BIGINT) AS as_long
  FROM (SELECT *, CASE WHEN regexp_full_match(trimmed, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                            AND NOT isinf(CAST(trimmed AS DOUBLE))
                       THEN CAST(trimmed AS DOUBLE) ELSE 0.0 END AS as_double
        FROM party_rows)
),
incident_totals AS (
  SELECT c.incident_code, coalesce(sum(p.as_double), 0.0) AS total_double,
         CAST(coalesce(sum(p.as_long), 0) AS BIGINT) AS total_count
  FROM current_incidents c LEFT JOIN party_parsed p ON c.incident_code = p.incident_code
  GROUP BY c.incident_code
)
