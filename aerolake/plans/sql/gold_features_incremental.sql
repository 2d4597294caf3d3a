-- Gold rows of 2026-03-10 to 2026-03-12, with windows that see earlier dates.
SELECT * FROM gold_features WHERE event_date BETWEEN DATE '2026-03-10' AND DATE '2026-03-12'
