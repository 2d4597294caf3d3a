-- Per date: cleaned weather rows, gold rows, labelled gold rows and shares.
WITH w AS (SELECT event_date, count(*) AS weather_rows FROM weather_clean GROUP BY ALL),
g AS (SELECT event_date, count(*) AS gold_rows, count(label_aqi) AS labelled_rows FROM gold_features GROUP BY ALL)
SELECT w.event_date, weather_rows, coalesce(gold_rows, 0) AS gold_rows, coalesce(labelled_rows, 0) AS labelled_rows,
  coalesce(gold_rows, 0) / weather_rows AS match_share,
  CASE WHEN coalesce(gold_rows, 0) > 0 THEN labelled_rows / gold_rows END AS label_share
FROM w LEFT JOIN g USING (event_date)
