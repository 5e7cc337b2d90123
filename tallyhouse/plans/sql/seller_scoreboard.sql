SELECT vendedor_id, vendedor, zona_vendedor, active_customers, orders,
    round(net / 100)::DECIMAL(20, 0) AS revenue,
    round(net / (100 * orders))::DECIMAL(20, 0) AS mean_ticket,
    (round(1000 * gain / nullif(net, 0)) / 10)::DECIMAL(20, 1) AS margin_pct,
    rank() OVER (ORDER BY net DESC) AS revenue_place,
    rank() OVER (ORDER BY gain / nullif(net, 0) DESC NULLS LAST) AS margin_place
FROM (
    SELECT vendedor_id, vendedor, zona_vendedor, count(DISTINCT cliente_id) AS active_customers,
        count(DISTINCT pedido_id) AS orders, sum(net) AS net, sum(gain) AS gain
    FROM sale_lines
    GROUP BY ALL
)
