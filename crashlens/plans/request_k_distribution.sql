-- Requests per resolved number of clusters.
WITH resolved AS (
WITH trimmed AS (
  SELECT request_id, k_param,
         translate(regexp_replace(k_param, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'),
                   '@NONASCII_DIGITS@', '@ASCII_DIGITS@') AS t
  FROM dashboard_requests
),
parsed AS (
  SELECT *, coalesce(regexp_full_match(t, '[+-]?[0-9]+(_[0-9]+)*'), false) AS valid,
         ltrim(regexp_replace(t, '[+_-]', '', 'g'), '0') AS digits
  FROM trimmed
)
SELECT request_id, k_param,
       CAST(CASE WHEN NOT valid THEN 5
                 ELSE greatest(1, least(10,
                        (CASE WHEN starts_with(t, '-') THEN -1 ELSE 1 END)
                        * (CASE WHEN length(digits) > 2 THEN 99 WHEN digits = '' THEN 0
                                ELSE CAST(digits AS INTEGER) END))) END AS INTEGER) AS k,
       NOT valid AS defaulted
FROM parsed
)
SELECT k, count(*) AS requests, count(*) FILTER (WHERE defaulted) AS defaulted,
       min(r.requested_at) AS first_requested_at, max(r.requested_at) AS last_requested_at
FROM resolved JOIN dashboard_requests r USING (request_id)
GROUP BY k
