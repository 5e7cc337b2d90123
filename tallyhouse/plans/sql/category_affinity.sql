WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY categoria) AS orders, count(DISTINCT pedido_id) OVER () AS all_orders,
        (strip_accents(lower(categoria)), categoria) AS sort_key
    FROM (SELECT DISTINCT pedido_id, categoria FROM delivered_lines JOIN dim_producto USING (producto_id))
)
SELECT one.categoria AS categoria_a, other.categoria AS categoria_b, count(*) AS together,
    (round(1000 * together / one.all_orders) / 10)::DECIMAL(20, 1) AS support_pct,
    (round(1000 * together * one.all_orders / (one.orders * other.orders)) / 1000)::DECIMAL(20, 3) AS lift
FROM held one
JOIN held other USING (pedido_id)
WHERE one.sort_key < other.sort_key
GROUP BY one.categoria, other.categoria, one.orders, other.orders, one.all_orders
