SELECT dia_semana, nombre_dia, count(*) AS orders, round(sum(net) / 100)::DECIMAL(20, 0) AS revenue,
    (round(1000 * count(*) / (SELECT count(*) FROM order_tickets)) / 10)::DECIMAL(20, 1) AS orders_pct
FROM order_tickets
JOIN calendar_dim USING (fecha)
GROUP BY dia_semana, nombre_dia
