-- The value of each order with sales.
SELECT pedido_id, fecha, anio_mes, cliente_id, razon_social, canal, sum(net)::BIGINT AS net
FROM sale_lines
GROUP BY ALL
