-- Customers along the cumulative margin curve.
SELECT *, row_number() OVER best_first AS place, count(*) OVER () AS everyone,
    sum(gain) OVER best_first AS gain_so_far, nullif(sum(gain) OVER (), 0) AS all_gain,
    if(100 * gain_so_far / all_gain <= 80, 'A', if(100 * gain_so_far / all_gain <= 95, 'B', 'C')) AS abc_class
FROM customer_figures
WINDOW best_first AS (ORDER BY gain DESC, cliente_id)
