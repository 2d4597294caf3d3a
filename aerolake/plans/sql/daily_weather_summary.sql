-- Per site and date: readings, temperature range and mean, mean humidity, strongest wind.
SELECT lat, lon, event_date, count(*) AS readings, min(temperature) AS min_temperature,
  max(temperature) AS max_temperature, avg(temperature) AS mean_temperature, avg(humidity) AS mean_humidity,
  max(wind_speed) AS max_wind_speed
FROM weather_clean GROUP BY ALL
