-- Rejected landed rows per feed and reason, with their share of the feed.
WITH totals AS (
  SELECT 'weather' AS feed, count(*) AS total FROM weather_readings
  UNION ALL SELECT 'traffic', count(*) FROM traffic_readings
  UNION ALL SELECT 'air', count(*) FROM air_readings
  UNION ALL SELECT 'uv', count(*) FROM uv_readings
)
SELECT q.feed, q.reason, count(*) AS rejected, count(*) / any_value(t.total) AS share
FROM quarantine_bad_readings q JOIN totals t USING (feed) GROUP BY q.feed, q.reason
