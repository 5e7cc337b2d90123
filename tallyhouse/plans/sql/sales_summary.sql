SELECT count(DISTINCT cliente_id) AS active_customers, count(DISTINCT pedido_id) AS orders,
    sum(cantidad)::BIGINT AS units,
    (sum(net) * 0.01)::DECIMAL(20, 2) AS revenue,
    (sum(gain) * 0.01)::DECIMAL(20, 2) AS margin,
    (round(1000 * sum(gain) / nullif(sum(net), 0)) / 10)::DECIMAL(20, 1) AS margin_pct,
    round(sum(net) / (100 * count(DISTINCT pedido_id)))::DECIMAL(20, 0) AS mean_ticket
FROM sale_lines
