-- Pairs of party types in the same incident, per incident type, with their lift over chance.
WITH
-- include: _feed_ctes
units AS (
  SELECT p.incident_code, c.incident_type,
         lower(regexp_replace(p.party_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS party,
         sum(p.as_long) AS units
  FROM party_parsed p JOIN current_incidents c ON p.incident_code = c.incident_code
  WHERE c.incident_type IS NOT NULL GROUP BY 1, 2, 3
),
part AS (
  SELECT * FROM units WHERE party <> '' AND units >= 1
),
having_type AS (
  SELECT incident_type, party, count(*) AS n FROM part GROUP BY 1, 2
),
total AS (
  SELECT incident_type, count(DISTINCT incident_code) AS n FROM part GROUP BY 1
),
pairs AS (
  SELECT a.incident_type, a.party AS party_a, b.party AS party_b, count(*) AS incident_count
  FROM part a JOIN part b ON a.incident_code = b.incident_code AND (a.party < b.party OR (a.party = b.party AND a.units >= 2))
  GROUP BY 1, 2, 3
)
SELECT p.incident_type, party_a, party_b, incident_count,
       CASE WHEN party_a <> party_b THEN incident_count * t.n / (a.n * b.n)::DOUBLE END AS lift
FROM pairs p
JOIN total t ON t.incident_type = p.incident_type
JOIN having_type a ON a.incident_type = p.incident_type AND a.party = party_a
JOIN having_type b ON b.incident_type = p.incident_type AND b.party = party_b
