-- The loaded orders after their feed, checked against the updated customers.
WITH winners AS (
    SELECT DISTINCT ON (pedido_id) borrado, pedido_id, fecha, cliente_id, strip_accents(lower(m.estado)) AS estado
    FROM stg_pedido m
    WHERE pedido_id IS NOT NULL AND (borrado OR (
        strip_accents(lower(canal_venta)) IN (SELECT folded FROM listed_codes WHERE column_name = 'canal_venta')
        AND strip_accents(lower(m.estado)) IN (SELECT folded FROM listed_codes WHERE column_name = 'estado')
        AND fecha IN (FROM model_days) AND vendedor_id IN (SELECT vendedor_id FROM dim_vendedor)
        AND cliente_id IN (SELECT cliente_id FROM updated_customers)
    ))
    ORDER BY registrado_en DESC, mensaje_id DESC
)
SELECT * EXCLUDE (borrado) FROM winners WHERE borrado IS NOT TRUE
UNION ALL
FROM loaded_orders ANTI JOIN winners USING (pedido_id)
