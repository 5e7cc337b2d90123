-- Each product's totals over its sales.
SELECT producto_id, producto, categoria, sum(cantidad)::BIGINT AS units, sum(net) AS net, sum(gain) AS gain,
    count(DISTINCT cliente_id) AS customers, max(fecha) AS last_sale
FROM sale_lines
GROUP BY ALL
