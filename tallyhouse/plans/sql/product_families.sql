WITH RECURSIVE linked AS (
    SELECT a, b
    FROM line_pairs pair
    JOIN product_orders one ON one.producto_id = a
    JOIN product_orders other ON other.producto_id = b
    WHERE pair.orders >= 25 AND 5 * pair.orders >= least(one.orders, other.orders)
        AND pair.orders * one.all_orders >= 10 * one.orders * other.orders
),
reached (producto_id, relative) AS (
    SELECT producto_id, producto_id FROM dim_producto
    UNION
    SELECT producto_id, b FROM reached JOIN linked ON a = relative
)
SELECT producto_id, min(relative) AS family_id, count(*) AS family_size,
    (SELECT count(*) FROM linked WHERE a = producto_id) AS links
FROM reached
GROUP BY producto_id
