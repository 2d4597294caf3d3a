-- Congestion by site and hour of day.
SELECT lat, lon, event_hour, count(*) AS readings, avg(congestion_index) AS mean_congestion_index,
  count(*) FILTER (WHERE is_congested) / nullif(count(is_congested), 0) AS congested_share,
  avg(delay_seconds) AS mean_delay_seconds
FROM traffic_clean GROUP BY ALL
