WITH written (table_name, column_name, bad_value) AS (
    SELECT 'dim_cliente', 'canal', canal FROM dim_cliente
    UNION ALL SELECT 'stg_cliente', 'canal', canal FROM stg_cliente
    UNION ALL SELECT 'fact_pedido', unnest(['canal_venta', 'estado']), unnest([canal_venta, estado]) FROM fact_pedido
    UNION ALL SELECT 'stg_pedido', unnest(['canal_venta', 'estado']), unnest([canal_venta, estado]) FROM stg_pedido
)
SELECT w.*, count(*) AS row_count
FROM written w
ANTI JOIN listed_codes c ON c.column_name = w.column_name AND folded = strip_accents(lower(bad_value))
WHERE bad_value IS NOT NULL
GROUP BY ALL
