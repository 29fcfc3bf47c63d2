-- The incident table as of the end of every month in which files landed, by locality.
WITH
-- include: _export_ctes
loads AS (
  SELECT CAST(row_number() OVER (ORDER BY month) AS INTEGER) AS version, month
  FROM (SELECT DISTINCT CAST(date_trunc('month', landed_at) AS DATE) AS month FROM export_files)
),
counted AS (
  SELECT l.version, l.month AS load_month, i.locality, count(*) AS incident_count,
         CAST(sum(t.total_count) AS BIGINT) AS total_involved
  FROM loads l
  JOIN export_files f ON date_trunc('month', f.landed_at) <= l.month
  JOIN ingested i ON i.file_id = f.file_id
  JOIN row_totals t ON i.file_id = t.file_id AND i.line_no = t.line_no
  WHERE i.locality IS NOT NULL
  GROUP BY ALL
),
result AS (
SELECT *, incident_count - coalesce(lag(incident_count) OVER (PARTITION BY locality ORDER BY version), 0) AS added
FROM counted
)
SELECT * FROM result
