-- The current version of every incident.
WITH
-- include: _feed_ctes
result AS (
SELECT * FROM current_incidents
)
SELECT * FROM result
