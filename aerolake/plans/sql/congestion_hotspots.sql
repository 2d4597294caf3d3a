-- Per site: observed date-hours, hours with a congested share of at least one half, and their share.
WITH h AS (
  SELECT lat, lon, event_date, event_hour,
    count(*) FILTER (WHERE is_congested) / nullif(count(is_congested), 0) AS share
  FROM traffic_clean GROUP BY ALL
)
SELECT lat, lon, count(*) AS hours_observed, count(*) FILTER (WHERE share >= 0.5) AS congested_hours,
  count(*) FILTER (WHERE share >= 0.5) / count(*) AS hotspot_share
FROM h GROUP BY ALL
