-- Cleaned UV readings: parsed site and time, repeats kept.
WITH parsed AS (
  SELECT *,
    TRY_CAST(trim(split_part(location, ',', 1)) AS DOUBLE) AS lat,
    TRY_CAST(trim(split_part(location, ',', 2)) AS DOUBLE) AS lon,
    CASE
      WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
        THEN timezone('UTC', TRY_CAST("timestamp" AS TIMESTAMPTZ))
      WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?')
        THEN TRY_CAST("timestamp" AS TIMESTAMP)
    END AS event_ts
  FROM uv_readings
)
SELECT location, "timestamp", uv_index, data_provider, lat, lon, event_ts,
       CAST(event_ts AS DATE) AS event_date, CAST(hour(event_ts) AS INTEGER) AS event_hour
FROM parsed
WHERE lat IS NOT NULL AND lon IS NOT NULL AND event_ts IS NOT NULL
