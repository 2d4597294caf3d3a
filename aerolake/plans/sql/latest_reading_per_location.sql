-- Newest cleaned weather reading per site.
SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (PARTITION BY lat, lon ORDER BY event_ts DESC) AS rn FROM weather_clean)
WHERE rn = 1
