SELECT grouping(anio_mes, categoria, zona)::INT AS total_level, anio_mes, categoria, zona,
    count(DISTINCT pedido_id) AS orders, count(DISTINCT cliente_id) AS active_customers, sum(cantidad)::BIGINT AS units,
    (sum(net) * 0.01)::DECIMAL(20, 2) AS revenue, (sum(gain) * 0.01)::DECIMAL(20, 2) AS margin
FROM sale_lines
GROUP BY CUBE (anio_mes, categoria, zona)
HAVING orders > 0
