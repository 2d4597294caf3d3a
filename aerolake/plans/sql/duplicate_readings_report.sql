-- Exact repeats and repeated reading keys per landed feed.
WITH keyed AS (
  SELECT 'weather' AS feed, lat, lon, event_ts FROM weather_parsed
  UNION ALL SELECT 'traffic', lat, lon, event_ts FROM traffic_parsed
  UNION ALL SELECT 'air', lat, lon, event_ts FROM air_parsed
  UNION ALL SELECT 'uv', lat, lon, event_ts FROM uv_parsed
), k AS (
  SELECT feed, count(*) AS keyed_rows, count(DISTINCT (lat, lon, event_ts)) AS distinct_keys
  FROM keyed WHERE lat IS NOT NULL AND lon IS NOT NULL AND event_ts IS NOT NULL GROUP BY feed
), b AS (
  SELECT 'weather' AS feed, (SELECT count(*) FROM weather_readings) AS bronze_rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM weather_readings)) AS distinct_rows
  UNION ALL SELECT 'traffic', (SELECT count(*) FROM traffic_readings), (SELECT count(*) FROM (SELECT DISTINCT * FROM traffic_readings))
  UNION ALL SELECT 'air', (SELECT count(*) FROM air_readings), (SELECT count(*) FROM (SELECT DISTINCT * FROM air_readings))
  UNION ALL SELECT 'uv', (SELECT count(*) FROM uv_readings), (SELECT count(*) FROM (SELECT DISTINCT * FROM uv_readings))
)
SELECT b.feed, b.bronze_rows, b.bronze_rows - b.distinct_rows AS exact_repeats,
  coalesce(k.keyed_rows, 0) AS keyed_rows, coalesce(k.keyed_rows - k.distinct_keys, 0) AS repeated_keys
FROM b LEFT JOIN k USING (feed)
