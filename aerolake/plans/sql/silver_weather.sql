-- Cleaned weather readings: parsed site and time, plausible values, one row per (lat, lon, event_ts).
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
  FROM weather_readings
), kept AS (
  SELECT * FROM parsed
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND event_ts IS NOT NULL
    AND (temperature IS NULL OR temperature BETWEEN -40 AND 60)
    AND (humidity IS NULL OR humidity BETWEEN 0 AND 100)
    AND (wind_speed IS NULL OR wind_speed >= 0)
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY lat, lon, event_ts
    ORDER BY location ASC NULLS LAST, updated_at ASC NULLS LAST, temperature ASC NULLS LAST,
             humidity ASC NULLS LAST, wind_speed ASC NULLS LAST, conditions ASC NULLS LAST,
             data_provider ASC NULLS LAST) AS rn
  FROM kept
)
SELECT location, updated_at, temperature, humidity, wind_speed, conditions, data_provider,
       lat, lon, event_ts, CAST(event_ts AS DATE) AS event_date, CAST(hour(event_ts) AS INTEGER) AS event_hour
FROM ranked WHERE rn = 1
