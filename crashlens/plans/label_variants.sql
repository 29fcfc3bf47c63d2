-- Report labels that differ only in surrounding white space or case.
WITH
-- include: _export_ctes
result AS (
SELECT kind, normalized, CAST(count(*) AS INTEGER) AS variants, list_sort(list(label)) AS labels,
       CAST(sum(measure) AS BIGINT) AS measure
FROM (
  SELECT 'locality' AS kind, locality AS label, count(*) AS measure FROM ingested WHERE locality IS NOT NULL GROUP BY locality
  UNION ALL
  SELECT 'vehicle', vehicle_type, sum(weight) FROM slots GROUP BY vehicle_type
  UNION ALL
  SELECT 'weather', weather, count(*) FROM ingested WHERE weather IS NOT NULL GROUP BY weather
) labels_by_kind,
LATERAL (SELECT lower(regexp_replace(label, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS normalized)
GROUP BY kind, normalized
HAVING count(*) >= 2
)
SELECT * FROM result
