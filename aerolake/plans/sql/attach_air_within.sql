-- Air group of the nearest second within one of each aligned row (same second first, then the earlier).
WITH j AS (
  SELECT lat, lon, event_ts, event_ts_sec FROM (
    SELECT w.lat, w.lon, w.event_ts, CAST(floor(epoch_us(w.event_ts) / 1000000) AS BIGINT) AS event_ts_sec,
      row_number() OVER (PARTITION BY w.lat, w.lon, w.event_ts ORDER BY w.event_ts) AS rn
    FROM weather_clean w JOIN traffic_clean t ON w.lat = t.lat AND w.lon = t.lon
     AND abs(epoch_us(t.event_ts) - epoch_us(w.event_ts)) <= 120000000) WHERE rn = 1
), g AS (
  SELECT lat, lon, CAST(floor(epoch_us(event_ts) / 1000000) AS BIGINT) AS sec, avg(aqi) AS label_aqi,
    avg(pm25) AS pm25, avg(pm10) AS pm10
  FROM air_quality_clean GROUP BY ALL
), c AS (
  SELECT j.*, g.sec AS air_sec, g.label_aqi, g.pm25, g.pm10,
    row_number() OVER (PARTITION BY j.lat, j.lon, j.event_ts
                       ORDER BY abs(g.sec - j.event_ts_sec) NULLS LAST, g.sec NULLS LAST) AS rn
  FROM j LEFT JOIN g ON g.lat = j.lat AND g.lon = j.lon AND abs(g.sec - j.event_ts_sec) <= 1
)
SELECT lat, lon, event_ts, event_ts_sec, air_sec, label_aqi, pm25, pm10 FROM c WHERE rn = 1
