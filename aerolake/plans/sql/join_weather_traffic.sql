-- Each cleaned weather reading with the nearest traffic reading at its site within 120 s (then the earlier).
WITH pairs AS (
  SELECT w.lat, w.lon, w.event_ts, CAST(floor(epoch_us(w.event_ts) / 1000000) AS BIGINT) AS event_ts_sec,
    w.temperature, w.humidity, w.data_provider AS weather_provider, t.event_ts AS traffic_event_ts,
    t.free_flow_speed, t.current_travel_time, t.free_flow_travel_time, t.data_provider AS traffic_provider,
    row_number() OVER (
      PARTITION BY w.lat, w.lon, w.event_ts
      ORDER BY abs(epoch_us(t.event_ts) - epoch_us(w.event_ts)), t.event_ts,
               t.free_flow_speed ASC NULLS LAST, t.current_travel_time ASC NULLS LAST,
               t.free_flow_travel_time ASC NULLS LAST, t.data_provider ASC NULLS LAST) AS rn
  FROM weather_clean w JOIN traffic_clean t ON w.lat = t.lat AND w.lon = t.lon
   AND abs(epoch_us(t.event_ts) - epoch_us(w.event_ts)) <= 120000000
)
SELECT * EXCLUDE (rn) FROM pairs WHERE rn = 1
