SELECT fecha, canal_venta, count(*) AS line_count, count(DISTINCT pedido_id) AS orders, sum(cantidad)::BIGINT AS units,
    sum(importe_neto)::DECIMAL(20, 2) AS revenue, sum(margen)::DECIMAL(20, 2) AS margin
FROM sale_lines
GROUP BY ALL
