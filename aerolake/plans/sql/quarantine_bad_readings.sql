-- Landed rows rejected by the cleaning rules, with the first failing reason.
WITH p AS (
  SELECT 'weather' AS feed, location, updated_at AS time_text,
    TRY_CAST(trim(split_part(location, ',', 1)) AS DOUBLE) AS lat, TRY_CAST(trim(split_part(location, ',', 2)) AS DOUBLE) AS lon,
    NOT ((temperature IS NULL OR temperature BETWEEN -40 AND 60) AND (humidity IS NULL OR humidity BETWEEN 0 AND 100)
         AND (wind_speed IS NULL OR wind_speed >= 0)) AS out_of_range
  FROM weather_readings
  UNION ALL
  SELECT 'traffic', location, updated_at,
    TRY_CAST(trim(split_part(location, ',', 1)) AS DOUBLE), TRY_CAST(trim(split_part(location, ',', 2)) AS DOUBLE),
    NOT ((free_flow_speed IS NULL OR free_flow_speed >= 0) AND (current_travel_time IS NULL OR current_travel_time >= 0)
         AND (free_flow_travel_time IS NULL OR free_flow_travel_time >= 0))
  FROM traffic_readings
  UNION ALL
  SELECT 'air', location, updated_at,
    TRY_CAST(trim(split_part(location, ',', 1)) AS DOUBLE), TRY_CAST(trim(split_part(location, ',', 2)) AS DOUBLE), false
  FROM air_readings
  UNION ALL
  SELECT 'uv', location, "timestamp",
    TRY_CAST(trim(split_part(location, ',', 1)) AS DOUBLE), TRY_CAST(trim(split_part(location, ',', 2)) AS DOUBLE), false
  FROM uv_readings
), t AS (
  SELECT *, CASE
      WHEN regexp_full_match(time_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
        THEN timezone('UTC', TRY_CAST(time_text AS TIMESTAMPTZ))
      WHEN regexp_full_match(time_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?')
        THEN TRY_CAST(time_text AS TIMESTAMP)
    END AS event_ts
  FROM p
), r AS (
  SELECT feed, location, time_text, CASE
      WHEN lat IS NULL OR lon IS NULL THEN 'bad_location'
      WHEN event_ts IS NULL THEN 'bad_time'
      WHEN out_of_range THEN 'out_of_range' END AS reason
  FROM t
)
SELECT feed, reason, location, time_text FROM r WHERE reason IS NOT NULL
