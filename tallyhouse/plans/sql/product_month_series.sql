WITH months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM sale_lines),
series AS (
    SELECT producto_id, month, coalesce(sold.units, 0) AS units, coalesce(net, 0) AS net,
        lag(coalesce(sold.units, 0), 1) OVER by_month AS units_prev_month,
        lag(coalesce(sold.units, 0), 12) OVER by_month AS units_prev_year
    FROM (SELECT producto_id, month FROM dim_producto, months)
    LEFT JOIN product_month_figures sold USING (producto_id, month)
    WINDOW by_month AS (PARTITION BY producto_id ORDER BY month)
),
runs AS (
    SELECT *, count(*) FILTER (units >= units_prev_month) OVER (PARTITION BY producto_id ORDER BY month) AS run
    FROM series
)
SELECT producto_id, strftime(month, '%Y-%m') AS anio_mes, units, (net * 0.01)::DECIMAL(20, 2) AS revenue,
    units_prev_month, units_prev_year,
    (row_number() OVER (PARTITION BY producto_id, run ORDER BY month) - 1)::INT AS falls_in_a_row
FROM runs
