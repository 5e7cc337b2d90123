WITH headers AS (
    SELECT 'fact_pedido' AS table_name, * FROM fact_pedido
    UNION ALL BY NAME SELECT 'stg_pedido' AS table_name, * FROM stg_pedido
),
lines AS (
    SELECT 'fact_pedido_item' AS table_name, * FROM fact_pedido_item
    UNION ALL BY NAME SELECT 'stg_pedido_item' AS table_name, * FROM stg_pedido_item
),
verdicts (table_name, column_name, value, known) AS (
    SELECT table_name, 'cliente_id', cliente_id::TEXT, cliente_id IN (SELECT cliente_id FROM dim_cliente) FROM headers
    UNION ALL SELECT table_name, 'vendedor_id', vendedor_id::TEXT,
        vendedor_id IN (SELECT vendedor_id FROM dim_vendedor) FROM headers
    UNION ALL SELECT table_name, 'fecha', fecha::TEXT, fecha IN (FROM model_days) FROM headers
    UNION ALL SELECT table_name, 'producto_id', producto_id::TEXT,
        producto_id IN (SELECT producto_id FROM dim_producto) FROM lines
    UNION ALL SELECT table_name, 'pedido_id', pedido_id::TEXT,
        EXISTS (FROM headers h
            WHERE h.pedido_id = l.pedido_id AND (h.table_name = 'fact_pedido' OR l.table_name = 'stg_pedido_item'))
    FROM lines l
    UNION ALL SELECT t, unnest(['cliente_id', 'vendedor_id', 'fecha']), NULL, NULL
    FROM unnest(['fact_pedido', 'stg_pedido']) u (t)
    UNION ALL SELECT t, unnest(['producto_id', 'pedido_id']), NULL, NULL
    FROM unnest(['fact_pedido_item', 'stg_pedido_item']) u (t)
)
SELECT table_name, column_name, count(value) AS rows_checked, count(value) FILTER (NOT known) AS orphan_rows,
    count(DISTINCT value) FILTER (NOT known) AS missing_values
FROM verdicts
GROUP BY ALL
