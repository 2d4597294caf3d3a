-- Spells of an AQI of 4 or more per rounded site, with gaps of at most six hours.
WITH readings AS (
  SELECT CAST(CAST(round(CAST(lat AS DECIMAL(18,8)), 3) AS DOUBLE) AS VARCHAR) || '#'
      || CAST(CAST(round(CAST(lon AS DECIMAL(18,8)), 3) AS DOUBLE) AS VARCHAR) AS geo_key, event_ts, max(aqi) AS aqi
  FROM air_quality_clean WHERE aqi IS NOT NULL GROUP BY ALL
), around AS (
  SELECT *, lag(event_ts) OVER w AS before_ts, lag(aqi) OVER w AS before_aqi, lead(event_ts) OVER w AS after_ts
  FROM readings WINDOW w AS (PARTITION BY geo_key ORDER BY event_ts)
), numbered AS (
  SELECT *, sum(CASE WHEN before_aqi >= 4 AND event_ts - before_ts <= INTERVAL 6 HOUR THEN 0 ELSE 1 END)
    OVER (PARTITION BY geo_key ORDER BY event_ts) AS spell
  FROM around WHERE aqi >= 4
)
SELECT geo_key, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS readings, max(aqi) AS peak_aqi,
  arg_max(CASE WHEN after_ts IS NULL THEN 'open' WHEN after_ts - event_ts <= INTERVAL 6 HOUR THEN 'cleared' ELSE 'silent' END, event_ts) AS ending
FROM numbered GROUP BY geo_key, spell
