-- Rows and means of all four feeds per rounded site and hour, and the hours since the site's previous row.
WITH stacked AS (
  SELECT lat, lon, event_ts, 1 AS weather, temperature, humidity, wind_speed FROM weather_clean
  UNION ALL BY NAME SELECT lat, lon, event_ts, 1 AS traffic, free_flow_speed, current_travel_time FROM traffic_clean
  UNION ALL BY NAME SELECT lat, lon, event_ts, 1 AS air, aqi, pm25, pm10 FROM air_quality_clean
  UNION ALL BY NAME SELECT lat, lon, event_ts, 1 AS uv, uv_index FROM uv_clean
), panel AS (
  SELECT CAST(CAST(round(CAST(lat AS DECIMAL(18,8)), 3) AS DOUBLE) AS VARCHAR) || '#'
      || CAST(CAST(round(CAST(lon AS DECIMAL(18,8)), 3) AS DOUBLE) AS VARCHAR) AS geo_key, date_trunc('hour', event_ts) AS hour_ts,
    count(weather) AS weather_rows, count(traffic) AS traffic_rows, count(air) AS air_rows, count(uv) AS uv_rows,
    avg(temperature) AS temperature, avg(humidity) AS humidity, avg(wind_speed) AS wind_speed, avg(free_flow_speed) AS free_flow_speed,
    avg(current_travel_time) AS current_travel_time, avg(aqi) AS aqi, avg(pm25) AS pm25, avg(pm10) AS pm10, avg(uv_index) AS uv_index
  FROM stacked GROUP BY ALL
)
SELECT *, date_diff('hour', lag(hour_ts) OVER (PARTITION BY geo_key ORDER BY hour_ts), hour_ts) AS hours_since_previous FROM panel
