-- Every message as a version of its incident, with its period of validity.
WITH
-- include: _feed_ctes
versions AS (
  SELECT *, row_number() OVER w AS version, lead(received_at) OVER w AS valid_to,
         lag(occurred_at) OVER w AS occurred_was, lag(locality) OVER w AS locality_was,
         lag(incident_type) OVER w AS type_was, lag(parties) OVER w AS parties_was,
         lag(weather) OVER w AS weather_was, lag(remarks) OVER w AS remarks_was
  FROM msgs WINDOW w AS (PARTITION BY incident_code ORDER BY received_at, feed_seq)
),
result AS (
SELECT feed_seq, incident_code, CAST(version AS INTEGER) AS version, received_at AS valid_from, valid_to,
       CASE WHEN version > 1 THEN list_filter([
         CASE WHEN occurred_at IS DISTINCT FROM occurred_was THEN 'occurred_at' END,
         CASE WHEN locality IS DISTINCT FROM locality_was THEN 'locality' END,
         CASE WHEN incident_type IS DISTINCT FROM type_was THEN 'incident_type' END,
         CASE WHEN parties IS DISTINCT FROM parties_was THEN 'parties' END,
         CASE WHEN weather IS DISTINCT FROM weather_was THEN 'weather' END,
         CASE WHEN remarks IS DISTINCT FROM remarks_was THEN 'remarks' END
       ], lambda x: x IS NOT NULL) END AS changed,
       occurred_at, locality, incident_type, parties, weather, remarks
FROM versions
)
SELECT * FROM result
