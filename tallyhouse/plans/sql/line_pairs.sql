-- Both orderings of every two products that share a delivered order, with their pairs of lines and their orders.
SELECT one.producto_id AS a, other.producto_id AS b, count(*) AS together, count(DISTINCT pedido_id) AS orders
FROM delivered_lines one
JOIN delivered_lines other USING (pedido_id)
WHERE a <> b
GROUP BY ALL
