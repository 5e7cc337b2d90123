WITH cells AS (
    SELECT 'stg_cliente' AS table_name, false AS deletion, to_json(message) AS fields FROM stg_cliente message
    UNION ALL SELECT 'stg_pedido', borrado IS TRUE, to_json(message) FROM stg_pedido message
    UNION ALL SELECT 'stg_pedido_item', false, to_json(message) FROM stg_pedido_item message
),
required AS (
    SELECT table_name, unnest(split(column_names, ' ')) AS column_name
    FROM (VALUES
        ('stg_cliente', 'cliente_id razon_social canal localidad fecha_alta limite_credito'),
        ('stg_pedido', 'pedido_id fecha cliente_id vendedor_id canal_venta estado'),
        ('stg_pedido_item', 'pedido_id linea producto_id cantidad precio_unitario descuento_pct costo_unitario')
    ) t (table_name, column_names)
)
SELECT r.table_name, column_name, count(fields) AS rows_checked,
    count(fields) - count(fields ->> column_name) AS null_rows
FROM required r
LEFT JOIN cells c ON c.table_name = r.table_name AND (NOT deletion OR column_name = 'pedido_id')
GROUP BY ALL
