WITH RECURSIVE held
    AS (SELECT DISTINCT pedido_id, producto_id FROM delivered_lines JOIN dim_producto USING (producto_id)),
found (pedido_id, members) AS (
    SELECT pedido_id, [producto_id] FROM held
    UNION ALL
    SELECT pedido_id, list_append(members, producto_id)
    FROM found
    JOIN held USING (pedido_id)
    WHERE producto_id > members[-1] AND len(members) < 5
    QUALIFY count(*) OVER (PARTITION BY members, producto_id) >= (SELECT greatest(25, count(*) / 1000) FROM deliveries)
)
SELECT array_to_string(members, ',') AS bundle, len(members)::INT AS products, count(*) AS orders,
    (round(100000 * count(*) / (SELECT count(*) FROM deliveries)) / 1000)::DECIMAL(20, 3) AS support_pct
FROM found
WHERE len(members) > 1
GROUP BY members
