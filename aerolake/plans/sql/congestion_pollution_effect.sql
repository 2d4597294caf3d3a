-- Fine dust of congested rows per site, and that of free rows at the same hours of day.
WITH rows AS (
  SELECT lat, lon, hour(event_ts) AS h, pm25, current_travel_time / free_flow_travel_time > 1.2 AS congested FROM gold_features
  WHERE pm25 IS NOT NULL AND current_travel_time IS NOT NULL AND free_flow_travel_time > 0
), compared AS (
  SELECT *, avg(pm25) FILTER (NOT congested) OVER w AS free_mean, count(*) FILTER (congested) OVER w AS n FROM rows WINDOW w AS (PARTITION BY lat, lon, h)
)
SELECT lat, lon, count(*) FILTER (congested) AS congested_rows, count(*) FILTER (NOT congested) AS free_rows,
  avg(pm25) FILTER (congested) AS pm25_congested, avg(free_mean) FILTER (congested) AS pm25_expected
FROM compared WHERE free_mean IS NOT NULL AND n > 0 GROUP BY lat, lon
