-- Cleaned air readings averaged per site and epoch second; provider of the earliest reading.
SELECT lat, lon, CAST(floor(epoch_us(event_ts) / 1000000) AS BIGINT) AS event_ts_sec, count(*) AS readings,
  avg(aqi) AS label_aqi, avg(pm25) AS pm25, avg(pm10) AS pm10, avg(no2) AS no2, avg(so2) AS so2, avg(o3) AS o3,
  avg(co) AS co, avg(nh3) AS nh3,
  first(data_provider ORDER BY event_ts, data_provider NULLS LAST) AS air_provider
FROM air_quality_clean GROUP BY ALL
