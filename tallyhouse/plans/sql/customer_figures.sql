-- Each customer's totals over its sales.
SELECT cliente_id, razon_social, canal, localidad, zona, min(fecha) AS first_purchase, max(fecha) AS last_purchase,
    min(age) AS idle_days, count(DISTINCT pedido_id) AS orders, count(DISTINCT producto_id) AS products,
    count(DISTINCT categoria) AS categories, sum(cantidad)::BIGINT AS units, sum(net) AS net, sum(gain) AS gain,
    sum(descuento_pct) AS discounts, count(*) AS lines
FROM sale_lines
GROUP BY ALL
