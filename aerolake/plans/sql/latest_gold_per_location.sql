-- Newest gold row per site.
SELECT lat, lon, event_ts, event_ts_sec, label_aqi, aqi_lag_1, aqi_delta_1, pm25_roll_mean_4, temp_centered
FROM (SELECT *, row_number() OVER (PARTITION BY lat, lon ORDER BY event_ts DESC) AS rn FROM gold_features)
WHERE rn = 1
