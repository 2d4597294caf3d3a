-- Gold base columns (values as in the gold table).
SELECT lat, lon, event_ts, event_ts_sec, label_aqi, pm25, pm10, temperature, humidity, free_flow_speed,
  free_flow_travel_time, current_travel_time
FROM gold_features
