WITH batch AS (
    SELECT min(pedido_id) AS first_order
    FROM fact_pedido
    WHERE fecha >= (SELECT date_trunc('month', max(fecha)) FROM fact_pedido)
)
SELECT cliente_id, first_purchase, last_purchase, idle_days, orders, products, units, revenue, margin,
    if(lowest >= first_order, 'inserted', if(highest < first_order, 'kept', 'updated')) AS outcome
FROM customer_360
JOIN (SELECT cliente_id, min(pedido_id) AS lowest, max(pedido_id) AS highest FROM sale_lines GROUP BY ALL)
    USING (cliente_id), batch
