-- Cleaned air readings: parsed site and time, conformed pollutant columns, repeats kept.
WITH parsed AS (
  SELECT *,
    TRY_CAST(trim(split_part(location, ',', 1)) AS DOUBLE) AS lat,
    TRY_CAST(trim(split_part(location, ',', 2)) AS DOUBLE) AS lon,
    CASE
      WHEN regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
        THEN timezone('UTC', TRY_CAST(updated_at AS TIMESTAMPTZ))
      WHEN regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?')
        THEN TRY_CAST(updated_at AS TIMESTAMP)
    END AS event_ts
  FROM air_readings
)
SELECT location, updated_at, CAST(aqi AS DOUBLE) AS aqi, pm2_5, pm10, no2, so2, o3, co, data_provider,
       pm2_5 AS pm25, CAST(NULL AS DOUBLE) AS nh3, lat, lon, event_ts,
       CAST(event_ts AS DATE) AS event_date, CAST(hour(event_ts) AS INTEGER) AS event_hour
FROM parsed
WHERE lat IS NOT NULL AND lon IS NOT NULL AND event_ts IS NOT NULL
