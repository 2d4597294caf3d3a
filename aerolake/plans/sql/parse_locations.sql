-- Every distinct site text of the landed feeds, parsed into latitude and longitude.
SELECT location,
  TRY_CAST(trim(split_part(location, ',', 1)) AS DOUBLE) AS lat,
  TRY_CAST(trim(split_part(location, ',', 2)) AS DOUBLE) AS lon
FROM (SELECT location FROM weather_readings UNION SELECT location FROM traffic_readings
      UNION SELECT location FROM air_readings UNION SELECT location FROM uv_readings)
WHERE location IS NOT NULL
