-- Row counts of the landed feeds and the cleaned tables.
SELECT 'weather_readings' AS table_name, count(*) AS row_count FROM weather_readings
UNION ALL SELECT 'traffic_readings', count(*) FROM traffic_readings
UNION ALL SELECT 'air_readings', count(*) FROM air_readings
UNION ALL SELECT 'uv_readings', count(*) FROM uv_readings
UNION ALL SELECT 'weather_clean', count(*) FROM weather_clean
UNION ALL SELECT 'traffic_clean', count(*) FROM traffic_clean
UNION ALL SELECT 'air_quality_clean', count(*) FROM air_quality_clean
UNION ALL SELECT 'uv_clean', count(*) FROM uv_clean
