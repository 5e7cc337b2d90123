-- The number of delivered orders that hold each product of the catalogue.
SELECT producto_id, nombre, count(DISTINCT pedido_id) AS orders, (SELECT count(*) FROM deliveries) AS all_orders
FROM delivered_lines
JOIN dim_producto USING (producto_id)
GROUP BY producto_id, nombre
