SELECT DISTINCT mensaje_id, registrado_en, pedido_id, linea, producto_id, nombre AS producto,
    if(precio_unitario = 0, 'error de carga (precio 0)', 'descuento por debajo del costo') AS cause,
    round(cantidad::DECIMAL(20, 0) * (precio_unitario * (1 - coalesce(descuento_pct, 0.000)) - m.costo_unitario),
        2)::DECIMAL(24, 2) AS margin
FROM stg_pedido_item m
LEFT JOIN dim_producto USING (producto_id)
WHERE precio_unitario = 0 OR margin < 0
