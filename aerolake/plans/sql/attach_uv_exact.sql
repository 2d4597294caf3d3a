-- UV group of the second before each aligned row, else of the second after.
WITH j AS (
  SELECT lat, lon, event_ts, event_ts_sec FROM (
    SELECT w.lat, w.lon, w.event_ts, CAST(floor(epoch_us(w.event_ts) / 1000000) AS BIGINT) AS event_ts_sec,
      row_number() OVER (PARTITION BY w.lat, w.lon, w.event_ts ORDER BY w.event_ts) AS rn
    FROM weather_clean w JOIN traffic_clean t ON w.lat = t.lat AND w.lon = t.lon
     AND abs(epoch_us(t.event_ts) - epoch_us(w.event_ts)) <= 120000000) WHERE rn = 1
), g AS (
  SELECT lat, lon, CAST(floor(epoch_us(event_ts) / 1000000) AS BIGINT) AS sec, avg(uv_index) AS uv_index,
    first(data_provider ORDER BY event_ts, data_provider NULLS LAST) AS uv_provider
  FROM uv_clean GROUP BY ALL
)
SELECT j.lat, j.lon, j.event_ts, j.event_ts_sec,
  CASE WHEN b.sec IS NOT NULL THEN b.sec ELSE a.sec END AS uv_sec,
  CASE WHEN b.sec IS NOT NULL THEN b.uv_index ELSE a.uv_index END AS uv_index,
  CASE WHEN b.sec IS NOT NULL THEN b.uv_provider ELSE a.uv_provider END AS uv_provider
FROM j
LEFT JOIN g b ON b.lat = j.lat AND b.lon = j.lon AND b.sec = j.event_ts_sec - 1
LEFT JOIN g a ON a.lat = j.lat AND a.lon = j.lon AND a.sec = j.event_ts_sec + 1
