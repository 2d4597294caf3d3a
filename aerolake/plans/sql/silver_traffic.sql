-- Cleaned traffic readings with site-median imputation and congestion metrics.
WITH parsed AS (
  SELECT location, free_flow_speed,
    CAST(current_travel_time AS BIGINT) AS current_travel_time,
    CAST(free_flow_travel_time AS BIGINT) AS free_flow_travel_time,
    road_closure, updated_at, data_provider,
    TRY_CAST(trim(split_part(location, ',', 1)) AS DOUBLE) AS lat,
    TRY_CAST(trim(split_part(location, ',', 2)) AS DOUBLE) AS lon,
    CASE
      WHEN regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
        THEN timezone('UTC', TRY_CAST(updated_at AS TIMESTAMPTZ))
      WHEN regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?')
        THEN TRY_CAST(updated_at AS TIMESTAMP)
    END AS event_ts
  FROM traffic_readings
), kept AS (
  SELECT * FROM parsed
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND event_ts IS NOT NULL
    AND (free_flow_speed IS NULL OR free_flow_speed >= 0)
    AND (current_travel_time IS NULL OR current_travel_time >= 0)
    AND (free_flow_travel_time IS NULL OR free_flow_travel_time >= 0)
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY lat, lon, event_ts
    ORDER BY location ASC NULLS LAST, free_flow_speed ASC NULLS LAST, current_travel_time ASC NULLS LAST,
             free_flow_travel_time ASC NULLS LAST, road_closure ASC NULLS LAST, updated_at ASC NULLS LAST,
             data_provider ASC NULLS LAST) AS rn
  FROM kept
), deduped AS (
  SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
), medians AS (
  SELECT lat, lon,
    quantile_disc(current_travel_time, 0.5) AS cur_med,
    quantile_disc(free_flow_travel_time, 0.5) AS ff_med
  FROM deduped GROUP BY lat, lon
), imputed AS (
  SELECT d.*,
    CAST(coalesce(d.current_travel_time, m.cur_med) AS BIGINT) AS current_travel_time_imputed,
    CAST(coalesce(d.free_flow_travel_time, m.ff_med) AS BIGINT) AS free_flow_travel_time_imputed
  FROM deduped d JOIN medians m USING (lat, lon)
)
SELECT location, free_flow_speed, current_travel_time, free_flow_travel_time, road_closure, updated_at,
       data_provider, lat, lon, event_ts, CAST(event_ts AS DATE) AS event_date,
       CAST(hour(event_ts) AS INTEGER) AS event_hour,
       current_travel_time_imputed, free_flow_travel_time_imputed,
       current_travel_time_imputed - free_flow_travel_time_imputed AS delay_seconds,
       CASE WHEN free_flow_travel_time_imputed <> 0
            THEN current_travel_time_imputed / free_flow_travel_time_imputed END AS congestion_index,
       CASE WHEN free_flow_travel_time_imputed <> 0
            THEN current_travel_time_imputed / free_flow_travel_time_imputed > 1.2 END AS is_congested
FROM imputed
