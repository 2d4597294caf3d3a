-- Per model feature and date from 25 March on: shares of nulls, and the largest gap between the distributions before and on that date.
WITH r AS (
  SELECT CASE WHEN event_date >= DATE '2026-03-25' THEN event_date END AS event_date, unnest([
    {'feature': 'temperature', 'x': round(CAST(temperature AS DOUBLE), 6)}, {'feature': 'humidity', 'x': round(CAST(humidity AS DOUBLE), 6)},
    {'feature': 'current_travel_time', 'x': round(CAST(current_travel_time AS DOUBLE), 6)}, {'feature': 'free_flow_speed', 'x': round(CAST(free_flow_speed AS DOUBLE), 6)},
    {'feature': 'free_flow_travel_time', 'x': round(CAST(free_flow_travel_time AS DOUBLE), 6)}, {'feature': 'pm25', 'x': round(CAST(pm25 AS DOUBLE), 6)},
    {'feature': 'pm10', 'x': round(CAST(pm10 AS DOUBLE), 6)}, {'feature': 'aqi_lag_1', 'x': round(CAST(aqi_lag_1 AS DOUBLE), 6)},
    {'feature': 'aqi_lag_2', 'x': round(CAST(aqi_lag_2 AS DOUBLE), 6)}], recursive := true)
  FROM gold_features WHERE event_date >= DATE '2026-03-25' OR label_aqi IS NOT NULL
), g AS (SELECT event_date, feature, count(*) AS n, count(x) AS k FROM r GROUP BY ALL),
points AS (SELECT DISTINCT feature, x FROM r WHERE x IS NOT NULL),
shares AS (
  SELECT g.feature, g.event_date, p.x, count(r.x) / any_value(g.k) AS share
  FROM g JOIN points p USING (feature) LEFT JOIN r ON r.feature = g.feature AND r.event_date IS NOT DISTINCT FROM g.event_date AND r.x <= p.x
  WHERE g.k > 0 GROUP BY ALL
), gaps AS (
  SELECT d.feature, d.event_date, max(abs(d.share - o.share)) AS distance
  FROM shares d JOIN shares o ON o.feature = d.feature AND o.x = d.x AND o.event_date IS NULL WHERE d.event_date IS NOT NULL GROUP BY ALL
)
SELECT d.feature, d.event_date, 1 - o.k / o.n AS training_null_share, 1 - d.k / d.n AS null_share, gaps.distance
FROM g d LEFT JOIN g o ON o.feature = d.feature AND o.event_date IS NULL LEFT JOIN gaps ON gaps.feature = d.feature AND gaps.event_date = d.event_date
WHERE d.event_date IS NOT NULL
