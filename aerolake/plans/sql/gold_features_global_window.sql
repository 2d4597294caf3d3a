-- Gold rows with one feature sequence over all sites, ordered by event second, time, lat, lon.
WITH base AS (
  SELECT event_ts, event_date, event_ts_sec, lat, lon, label_aqi, pm25, pm10, temperature, humidity,
    free_flow_speed, free_flow_travel_time, current_travel_time FROM gold_features
)
SELECT *,
  lag(label_aqi, 1) OVER s AS aqi_lag_1,
  lag(label_aqi, 2) OVER s AS aqi_lag_2,
  label_aqi - lag(label_aqi, 1) OVER s AS aqi_delta_1,
  avg(pm25) OVER f AS pm25_roll_mean_4,
  avg(pm10) OVER f AS pm10_roll_mean_4,
  avg(free_flow_speed) OVER f AS free_flow_speed_roll_mean_4,
  avg(free_flow_travel_time) OVER f AS free_flow_travel_time_roll_mean_4,
  avg(current_travel_time) OVER f AS current_travel_time_roll_mean_4,
  temperature - avg(temperature) OVER f AS temp_centered,
  humidity - avg(humidity) OVER f AS humidity_centered
FROM base
WINDOW s AS (ORDER BY event_ts_sec, event_ts, lat, lon),
       f AS (ORDER BY event_ts_sec, event_ts, lat, lon ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
