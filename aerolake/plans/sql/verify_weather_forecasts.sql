-- Errors of forecast temperatures by days ahead, against the nearest measurement within 30 minutes.
WITH fetched AS (
  SELECT DISTINCT fetch_id, lat, lon, fetched_at, CAST(payload AS JSON) AS body FROM provider_payloads WHERE feed = 'forecast' AND json_valid(payload)
), listed AS (
  SELECT fetch_id, lat, lon, fetched_at, unnest(from_json(json_extract(body, '$.list'), '["JSON"]')) AS entry, generate_subscripts(from_json(json_extract(body, '$.list'), '["JSON"]'), 1) AS number
  FROM fetched WHERE json_type(body, '$.list') = 'ARRAY'
), entries AS (
  SELECT fetch_id, number, lat, lon, make_timestamp(CAST(entry->>'$.dt' AS BIGINT) * 1000000) AS due, CAST(entry->>'$.main.temp' AS DOUBLE) AS forecast,
    CAST(floor((CAST(entry->>'$.dt' AS BIGINT) - epoch(fetched_at)) / 86400) AS INTEGER) AS days_ahead
  FROM listed WHERE json_type(entry, '$.dt') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND json_type(entry, '$.main.temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
), matched AS (
  SELECT fetch_id, number, days_ahead, forecast, arg_min(w.temperature, (abs(epoch_us(w.event_ts) - epoch_us(due)), w.event_ts)) AS measured
  FROM entries e LEFT JOIN (SELECT * FROM weather_clean WHERE temperature IS NOT NULL) w
    ON w.lat = e.lat AND w.lon = e.lon AND w.event_ts BETWEEN due - INTERVAL 30 MINUTE AND due + INTERVAL 30 MINUTE
  GROUP BY ALL
)
SELECT days_ahead, count(*) AS forecasts, count(measured) AS verified, avg(forecast) FILTER (measured IS NOT NULL) AS mean_forecast,
  avg(measured) AS mean_measured, avg(abs(forecast - measured)) AS mean_absolute_error, sqrt(avg((forecast - measured) ** 2)) AS root_mean_squared_error
FROM matched GROUP BY days_ahead
