-- Cleaned UV readings averaged per site and epoch second; provider of the earliest reading.
SELECT lat, lon, CAST(floor(epoch_us(event_ts) / 1000000) AS BIGINT) AS event_ts_sec, count(*) AS readings,
  avg(uv_index) AS uv_index,
  first(data_provider ORDER BY event_ts, data_provider NULLS LAST) AS uv_provider
FROM uv_clean GROUP BY ALL
