-- Each month's totals over its sales, and its place among the months with sales.
SELECT anio_mes, month, count(DISTINCT pedido_id) AS orders, count(DISTINCT cliente_id) AS active_customers,
    sum(cantidad)::BIGINT AS units, sum(gross) AS gross, sum(net) AS net, sum(gain) AS gain,
    row_number() OVER (ORDER BY month) AS place
FROM sale_lines
GROUP BY anio_mes, month
