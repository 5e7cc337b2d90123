-- The orders that a full load accepts, with their state as listed.
SELECT pedido_id, fecha, cliente_id, strip_accents(lower(estado)) AS estado
FROM fact_pedido
SEMI JOIN loaded_customers USING (cliente_id)
SEMI JOIN dim_vendedor USING (vendedor_id)
SEMI JOIN model_days USING (fecha)
WHERE strip_accents(lower(canal_venta)) IN (SELECT folded FROM listed_codes WHERE column_name = 'canal_venta')
    AND strip_accents(lower(estado)) IN (SELECT folded FROM listed_codes WHERE column_name = 'estado')
