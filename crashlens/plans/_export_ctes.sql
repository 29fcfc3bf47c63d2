-- Shared steps of the reference SQL over export_files and export_lines:
-- line cleaning, header layouts and column roles, line classification,
-- accepted incident rows and parsed quantities.  Job statements include
-- these steps and add their own final query.
src AS (
  SELECT file_id, line_no, line,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS text
  FROM export_lines
),
hdr AS (
  SELECT file_id, CASE WHEN strpos(text, ';') > 0 THEN ';' ELSE ',' END AS sep,
         list_transform(
           CASE WHEN strpos(text, ';') > 0
                THEN regexp_extract_all(text || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
                ELSE regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) END,
           lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                     THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS raw_names
  FROM src WHERE line_no = 1
),
hdr_cols AS (
  SELECT file_id, sep, pos,
         regexp_replace(name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS name
  FROM (SELECT file_id, sep, unnest(raw_names) AS name, generate_subscripts(raw_names, 1) AS pos FROM hdr)
),
hdr_folded AS (
  SELECT *, strip_accents(lower(name)) AS folded FROM hdr_cols
),
file_flags AS (
  SELECT file_id,
         bool_or(folded LIKE '%tipo implic%') AS strict_type,
         min(pos) FILTER (WHERE folded LIKE '%clima%' OR folded LIKE '%condicion%' OR folded LIKE '%weather%') AS weather_first
  FROM hdr_folded GROUP BY file_id
),
col_roles AS (
  SELECT h.file_id, h.sep, h.pos, h.name,
         CASE WHEN folded = 'fecha incidente' THEN 'date'
              WHEN folded = 'hora' THEN 'time'
              WHEN folded = 'localidad' THEN 'locality'
              WHEN folded LIKE 'cant%' THEN 'quantity'
              WHEN folded LIKE '%tipo implic%'
                   OR (NOT f.strict_type AND folded LIKE 'tipo%' AND folded LIKE '%implic%') THEN 'party_type'
              WHEN h.pos = f.weather_first THEN 'weather' END AS role
  FROM hdr_folded h JOIN file_flags f USING (file_id)
),
col_slots AS (
  SELECT *, CASE WHEN role IN ('party_type', 'quantity')
                 THEN row_number() OVER (PARTITION BY file_id, role ORDER BY pos) END AS slot
  FROM col_roles
),
layouts AS (
  SELECT file_id, any_value(sep) AS sep,
         list(name ORDER BY pos) AS names,
         count(*) AS column_count,
         min(pos) FILTER (WHERE role = 'date') AS date_pos,
         min(pos) FILTER (WHERE role = 'time') AS time_pos,
         min(pos) FILTER (WHERE role = 'locality') AS locality_pos,
         min(pos) FILTER (WHERE role = 'weather') AS weather_pos,
         coalesce(list(pos ORDER BY pos) FILTER (WHERE role = 'party_type'), []) AS type_pos,
         coalesce(list(pos ORDER BY pos) FILTER (WHERE role = 'quantity'), []) AS qty_pos,
         bool_or(role = 'time') AS has_time,
         bool_or(role = 'locality') AS has_locality,
         bool_or(role = 'weather') AS has_weather
  FROM col_slots GROUP BY file_id
),
split_lines AS (
  SELECT s.file_id, s.line_no, s.line, s.text, l.*,
         list_transform(
           CASE WHEN l.sep = ';'
                THEN regexp_extract_all(s.text || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
                ELSE regexp_extract_all(s.text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) END,
           lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                     THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS fields
  FROM src s JOIN layouts l ON s.file_id = l.file_id
  WHERE s.line_no > 1
),
classified AS (
  SELECT *,
         CASE WHEN text = '' THEN 'blank'
              WHEN list_transform(fields, lambda f: regexp_replace(f, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) = names
                THEN 'repeated_header'
              WHEN len(fields) > column_count THEN 'too_many_fields' END AS status
  FROM split_lines
),
accepted_values AS (
  SELECT file_id, line_no, date_pos, time_pos, locality_pos, weather_pos, type_pos, qty_pos,
         list_transform(fields, lambda f: CASE WHEN f IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')
                                          THEN NULL ELSE f END) AS vals
  FROM classified WHERE status IS NULL
),
ingested AS (
  SELECT file_id, line_no,
         vals[date_pos] AS incident_date,
         vals[time_pos] AS incident_time,
         vals[locality_pos] AS locality,
         vals[weather_pos] AS weather,
         list_transform(type_pos, lambda p: vals[p]) AS party_types,
         list_transform(qty_pos, lambda p: vals[p]) AS quantities
  FROM accepted_values
),
qty_raw AS (
  SELECT file_id, line_no, slot, raw,
         regexp_replace(raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS trimmed
  FROM (SELECT file_id, line_no, unnest(quantities) AS raw, generate_subscripts(quantities, 1) AS slot FROM ingested)
),
qty_parsed AS (
  SELECT file_id, line_no, slot, raw,
         CASE WHEN regexp_full_match(trimmed, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND NOT isinf(CAST(trimmed AS DOUBLE))
              THEN CAST(trimmed AS DOUBLE) ELSE 0.0 END AS as_double
  FROM qty_raw
),
quantities AS (
  SELECT file_id, line_no, slot, raw, as_double, CAST(trunc(as_double) AS BIGINT) AS as_long FROM qty_parsed
),
row_totals AS (
  SELECT i.file_id, i.line_no,
         coalesce(sum(q.as_double), 0.0) AS total_involved,
         CAST(coalesce(sum(q.as_long), 0) AS BIGINT) AS total_count
  FROM ingested i LEFT JOIN quantities q ON i.file_id = q.file_id AND i.line_no = q.line_no
  GROUP BY i.file_id, i.line_no
),
hours AS (
  SELECT file_id, line_no, incident_time,
         CASE WHEN regexp_full_match(incident_time, '([01]?[0-9]|2[0-3]):[0-5]?[0-9](:[0-5]?[0-9])?')
              THEN CAST(regexp_extract(incident_time, '^([01]?[0-9]|2[0-3]):', 1) AS INTEGER) END AS hour
  FROM ingested
),
clean AS (
  SELECT i.file_id, i.line_no, i.incident_date, i.incident_time, i.locality, t.total_involved, h.hour
  FROM ingested i
  JOIN row_totals t ON i.file_id = t.file_id AND i.line_no = t.line_no
  JOIN hours h ON i.file_id = h.file_id AND i.line_no = h.line_no
  WHERE h.hour IS NOT NULL AND t.total_involved > 0
),
slots AS (
  SELECT i.file_id, i.line_no, s.slot, s.party_type,
         regexp_replace(s.party_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS vehicle_type,
         CASE WHEN s.slot <= len(i.quantities) THEN i.quantities[s.slot] END AS quantity,
         CASE WHEN s.slot <= len(i.quantities) THEN coalesce(q.as_long, 0) ELSE 1 END AS weight
  FROM ingested i
  JOIN (SELECT file_id, line_no, unnest(party_types) AS party_type, generate_subscripts(party_types, 1) AS slot
        FROM ingested) s ON i.file_id = s.file_id AND i.line_no = s.line_no
  LEFT JOIN quantities q ON q.file_id = s.file_id AND q.line_no = s.line_no AND q.slot = s.slot
  WHERE s.party_type IS NOT NULL
)
