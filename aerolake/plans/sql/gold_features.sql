-- Gold feature rows: weather aligned with the nearest traffic reading within 120 s and the
-- per-second air group one second before (else after), plus per-site lag and rolling features.
WITH w AS (
  SELECT lat, lon, event_ts, temperature, humidity FROM weather_clean
), t AS (
  SELECT lat, lon, event_ts AS traffic_ts, free_flow_speed, current_travel_time, free_flow_travel_time,
         data_provider AS traffic_provider
  FROM traffic_clean
), pairs AS (
  SELECT w.*, t.traffic_ts, t.free_flow_speed, t.current_travel_time, t.free_flow_travel_time,
    row_number() OVER (
      PARTITION BY w.lat, w.lon, w.event_ts
      ORDER BY abs(epoch_us(t.traffic_ts) - epoch_us(w.event_ts)), t.traffic_ts,
               t.free_flow_speed ASC NULLS LAST, t.current_travel_time ASC NULLS LAST,
               t.free_flow_travel_time ASC NULLS LAST, t.traffic_provider ASC NULLS LAST) AS rn
  FROM w JOIN t ON w.lat = t.lat AND w.lon = t.lon
   AND abs(epoch_us(t.traffic_ts) - epoch_us(w.event_ts)) <= 120000000
), base AS (
  SELECT * EXCLUDE (rn, traffic_ts), CAST(floor(epoch_us(event_ts) / 1000000) AS BIGINT) AS event_ts_sec
  FROM pairs WHERE rn = 1
), air AS (
  SELECT lat, lon, CAST(floor(epoch_us(event_ts) / 1000000) AS BIGINT) AS sec,
         avg(aqi) AS label_aqi, avg(pm25) AS pm25, avg(pm10) AS pm10
  FROM air_quality_clean GROUP BY ALL
), aligned AS (
  SELECT b.*,
    CASE WHEN a1.sec IS NOT NULL THEN a1.label_aqi ELSE a2.label_aqi END AS label_aqi,
    CASE WHEN a1.sec IS NOT NULL THEN a1.pm25 ELSE a2.pm25 END AS pm25,
    CASE WHEN a1.sec IS NOT NULL THEN a1.pm10 ELSE a2.pm10 END AS pm10
  FROM base b
  LEFT JOIN air a1 ON a1.lat = b.lat AND a1.lon = b.lon AND a1.sec = b.event_ts_sec - 1
  LEFT JOIN air a2 ON a2.lat = b.lat AND a2.lon = b.lon AND a2.sec = b.event_ts_sec + 1
)
SELECT event_ts, CAST(event_ts AS DATE) AS event_date, event_ts_sec, lat, lon, label_aqi, pm25, pm10,
  temperature, humidity, free_flow_speed, free_flow_travel_time, current_travel_time,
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
FROM aligned
WINDOW s AS (PARTITION BY lat, lon ORDER BY event_ts),
       f AS (PARTITION BY lat, lon ORDER BY event_ts ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
