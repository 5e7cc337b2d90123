WITH free AS (
    SELECT *, (
        SELECT arg_max(donor.precio_unitario, (donor.fecha, donor.pedido_id, donor.linea))
        FROM delivered_lines donor
        WHERE donor.producto_id = l.producto_id AND donor.fecha <= l.fecha AND donor.precio_unitario > 0
    ) AS sale_price
    FROM delivered_lines l
    WHERE precio_unitario = 0
)
SELECT pedido_id, linea, producto_id, fecha, coalesce(sale_price, precio_lista) AS proposed_price,
    if(sale_price IS NOT NULL, 'sale', if(precio_lista IS NOT NULL, 'list', 'none')) AS price_source,
    round(cantidad::DECIMAL(20, 0) * proposed_price * (1 - descuento_pct), 2)::DECIMAL(20, 2) AS lost_revenue
FROM free
LEFT JOIN dim_producto USING (producto_id)
