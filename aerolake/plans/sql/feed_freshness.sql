-- Per feed and site: readings, first and last event time, hours since the last.
WITH u AS (
  SELECT 'weather' AS feed, lat, lon, event_ts FROM weather_clean
  UNION ALL SELECT 'traffic', lat, lon, event_ts FROM traffic_clean
  UNION ALL SELECT 'air', lat, lon, event_ts FROM air_quality_clean
  UNION ALL SELECT 'uv', lat, lon, event_ts FROM uv_clean
)
SELECT feed, lat, lon, count(*) AS readings, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
  (epoch_us(TIMESTAMP '2026-03-31 00:00:00') - epoch_us(max(event_ts))) / 3600000000.0 AS hours_since_last
FROM u GROUP BY ALL
