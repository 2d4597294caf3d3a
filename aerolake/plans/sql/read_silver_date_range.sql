-- Cleaned traffic rows of 2026-03-10 to 2026-03-12.
SELECT lat, lon, event_ts, event_date, current_travel_time_imputed, free_flow_travel_time_imputed,
  congestion_index, is_congested
FROM traffic_clean WHERE event_date BETWEEN DATE '2026-03-10' AND DATE '2026-03-12'
