SELECT cliente_id, greatest(fecha_alta, period_start) AS window_start, window_end,
    (window_end - window_start)::INT AS window_days, idle_days, orders,
    (round(30000 * orders / window_days) / 1000)::DECIMAL(20, 3) AS monthly_orders
FROM (SELECT cliente_id, min(age) AS idle_days, count(*) AS orders FROM deliveries GROUP BY ALL)
JOIN dim_cliente USING (cliente_id),
    (SELECT min(fecha) AS period_start, max(fecha) AS window_end FROM deliveries)
WHERE window_start < window_end
