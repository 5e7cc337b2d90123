-- Each product's totals in each month in which it has sales.
SELECT producto_id, producto, categoria, month, sum(cantidad)::BIGINT AS units, sum(net) AS net
FROM sale_lines
GROUP BY ALL
