-- Daily air-quality summary per site.
SELECT lat, lon, event_date, count(*) AS readings, avg(aqi) AS mean_aqi, max(aqi) AS max_aqi,
  avg(pm25) AS mean_pm25, avg(pm10) AS mean_pm10
FROM air_quality_clean GROUP BY ALL
