-- Congestion on raw travel times; an unusable free-flow time gives a null index, the flag is never null.
SELECT lat, lon, event_ts,
  current_travel_time - free_flow_travel_time AS delay_seconds,
  CASE WHEN free_flow_travel_time > 0 AND current_travel_time IS NOT NULL
       THEN current_travel_time / free_flow_travel_time END AS congestion_index,
  coalesce(CASE WHEN free_flow_travel_time > 0 AND current_travel_time IS NOT NULL
       THEN current_travel_time / free_flow_travel_time > 1.2 END, false) AS is_congested
FROM traffic_clean
