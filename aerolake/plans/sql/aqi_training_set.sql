-- Labelled gold rows with the nine model features, nulls as 0.
SELECT lat, lon, event_ts, label_aqi,
  coalesce(CAST(temperature AS DOUBLE), 0) AS temperature, coalesce(CAST(humidity AS DOUBLE), 0) AS humidity,
  coalesce(CAST(current_travel_time AS DOUBLE), 0) AS current_travel_time,
  coalesce(CAST(free_flow_speed AS DOUBLE), 0) AS free_flow_speed,
  coalesce(CAST(free_flow_travel_time AS DOUBLE), 0) AS free_flow_travel_time,
  coalesce(CAST(pm25 AS DOUBLE), 0) AS pm25, coalesce(CAST(pm10 AS DOUBLE), 0) AS pm10,
  coalesce(CAST(aqi_lag_1 AS DOUBLE), 0) AS aqi_lag_1, coalesce(CAST(aqi_lag_2 AS DOUBLE), 0) AS aqi_lag_2
FROM gold_features WHERE label_aqi IS NOT NULL
