WITH winners AS (
    SELECT DISTINCT ON (pedido_id) borrado, pedido_id, fecha, cliente_id, vendedor_id, channel.code AS canal_venta,
        state.code AS estado
    FROM stg_pedido m
    LEFT JOIN listed_codes channel ON channel.column_name = 'canal_venta'
        AND channel.folded = strip_accents(lower(m.canal_venta))
    LEFT JOIN listed_codes state ON state.column_name = 'estado' AND state.folded = strip_accents(lower(m.estado))
    WHERE pedido_id IS NOT NULL AND (borrado OR (
        channel.code IS NOT NULL AND state.code IS NOT NULL AND fecha IN (FROM model_days)
        AND cliente_id IN (SELECT cliente_id FROM dim_cliente) AND vendedor_id IN (SELECT vendedor_id FROM dim_vendedor)
    ))
    ORDER BY registrado_en DESC, mensaje_id DESC
)
SELECT * EXCLUDE (borrado), if(pedido_id IN (SELECT pedido_id FROM fact_pedido), 'updated', 'inserted') AS outcome
FROM winners
WHERE borrado IS NOT TRUE
UNION ALL
SELECT *, 'kept' FROM fact_pedido ANTI JOIN winners USING (pedido_id)
