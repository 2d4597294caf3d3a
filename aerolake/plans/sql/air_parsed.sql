-- Landed air rows with parsed site and time (no filtering).
SELECT TRY_CAST(trim(split_part(location, ',', 1)) AS DOUBLE) AS lat,
  TRY_CAST(trim(split_part(location, ',', 2)) AS DOUBLE) AS lon,
  CASE
    WHEN regexp_full_match("updated_at", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
      THEN timezone('UTC', TRY_CAST("updated_at" AS TIMESTAMPTZ))
    WHEN regexp_full_match("updated_at", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?')
      THEN TRY_CAST("updated_at" AS TIMESTAMP)
  END AS event_ts
FROM air_readings
