-- The days on which the model accepts orders.
SELECT unnest(generate_series(DATE '2024-09-01', DATE '2026-08-31', INTERVAL 1 DAY))::DATE AS fecha
