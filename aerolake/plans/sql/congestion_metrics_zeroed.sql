-- Congestion on imputed travel times; an unusable free-flow time gives index 0 and not congested.
SELECT lat, lon, event_ts,
  current_travel_time_imputed - free_flow_travel_time_imputed AS delay_seconds,
  CASE WHEN free_flow_travel_time_imputed > 0 AND current_travel_time_imputed IS NOT NULL
       THEN current_travel_time_imputed / free_flow_travel_time_imputed ELSE 0.0 END AS congestion_index,
  CASE WHEN free_flow_travel_time_imputed > 0 AND current_travel_time_imputed IS NOT NULL
       THEN current_travel_time_imputed / free_flow_travel_time_imputed > 1.2 ELSE false END AS is_congested
FROM traffic_clean
