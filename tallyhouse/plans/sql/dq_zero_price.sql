SELECT count(*) FILTER (precio_unitario = 0) AS zero_price_lines,
    (round(100000 * zero_price_lines / nullif(count(*), 0)) / 1000)::DECIMAL(20, 3) AS zero_price_pct,
    count(DISTINCT pedido_id) FILTER (precio_unitario = 0) AS zero_price_orders
FROM fact_pedido_item
