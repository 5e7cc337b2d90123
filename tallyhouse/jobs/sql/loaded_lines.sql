-- The lines that a full load accepts.
SELECT pedido_id, linea, producto_id, cantidad, importe_neto, margen
FROM line_measures
SEMI JOIN loaded_orders USING (pedido_id)
SEMI JOIN dim_producto USING (producto_id)
