-- Cleaned air rows still within 48 hours of 2026-03-31T00:00:00Z (later rows stay).
SELECT * FROM air_quality_clean
WHERE epoch_us(event_ts) + 172800000000 >= epoch_us(TIMESTAMP '2026-03-31 00:00:00')
