WITH customers AS (
    FROM dim_cliente WHERE strip_accents(lower(canal)) IN (SELECT folded FROM listed_codes WHERE column_name = 'canal')
),
orders AS (
    FROM fact_pedido
    SEMI JOIN customers USING (cliente_id)
    SEMI JOIN dim_vendedor USING (vendedor_id)
    SEMI JOIN model_days USING (fecha)
    WHERE strip_accents(lower(canal_venta)) IN (SELECT folded FROM listed_codes WHERE column_name = 'canal_venta')
        AND strip_accents(lower(estado)) IN (SELECT folded FROM listed_codes WHERE column_name = 'estado')
),
lines AS (FROM fact_pedido_item JOIN orders USING (pedido_id) SEMI JOIN dim_producto USING (producto_id))
SELECT table_name, rows_loaded, coalesce(rows_read - rows_loaded, 0) AS rows_rejected
FROM (
    SELECT 'dim_vendedor' AS table_name, count(*) AS rows_loaded, NULL AS rows_read FROM dim_vendedor
    UNION ALL SELECT 'dim_producto', count(*), NULL FROM dim_producto
    UNION ALL SELECT 'dim_calendario', count(*), NULL FROM model_days
    UNION ALL SELECT 'dim_cliente', count(*), (SELECT count(*) FROM dim_cliente) FROM customers
    UNION ALL SELECT 'fact_pedido', count(*), (SELECT count(*) FROM fact_pedido) FROM orders
    UNION ALL SELECT 'fact_pedido_item', count(*), (SELECT count(*) FROM fact_pedido_item) FROM lines
    UNION ALL SELECT 'mv_ficha_cliente', count(DISTINCT cliente_id), NULL FROM lines
    WHERE strip_accents(lower(estado)) = 'entregado'
)
