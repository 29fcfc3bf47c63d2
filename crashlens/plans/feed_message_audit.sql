-- One-row validation of the feed.
WITH
-- include: _feed_ctes
result AS (
SELECT (SELECT count(*) FROM incident_feed) AS rows,
       (SELECT count(*) FROM msgs) AS messages,
       (SELECT count(*) FROM incident_feed) - (SELECT count(*) FROM msgs) AS redelivered,
       (SELECT count(DISTINCT incident_code) FROM msgs) AS incidents,
       (SELECT count(*) FROM (SELECT incident_code FROM msgs GROUP BY incident_code HAVING count(*) > 1)) AS corrected,
       (SELECT count(*) FROM msgs WHERE occurred_at IS NULL) AS undated,
       (SELECT count(*) FROM msgs WHERE received_at > occurred_at + INTERVAL 24 HOURS) AS late,
       (SELECT count(*) FROM msgs WHERE received_at < occurred_at) AS early,
       (SELECT count(*) FROM msgs WHERE parties IS NULL OR len(parties) = 0) AS no_parties,
       (SELECT count(*) FROM msgs WHERE locality IS NULL) AS no_locality
)
SELECT * FROM result
