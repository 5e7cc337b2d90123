SELECT pedido_id, linea, fecha, anio, mes, nombre_mes, anio_mes, trimestre, dia_semana, nombre_dia, es_fin_semana,
    cliente_id, razon_social, canal, localidad, c.zona, vendedor_id, s.nombre AS vendedor, s.zona AS zona_vendedor,
    canal_venta, estado, producto_id, p.nombre AS producto, categoria, subcategoria, marca,
    cantidad, precio_unitario, descuento_pct, importe_bruto, importe_neto, margen
FROM line_measures
JOIN fact_pedido USING (pedido_id)
JOIN calendar_dim USING (fecha)
JOIN dim_cliente c USING (cliente_id)
JOIN dim_vendedor s USING (vendedor_id)
JOIN dim_producto p USING (producto_id)
