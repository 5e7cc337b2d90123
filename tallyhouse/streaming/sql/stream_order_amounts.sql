WITH headers AS (
    SELECT DISTINCT ON (pedido_id) * FROM stg_pedido
    WHERE pedido_id IS NOT NULL ORDER BY registrado_en DESC, mensaje_id DESC
),
lines AS (
    SELECT DISTINCT ON (pedido_id, linea) pedido_id,
        round(cantidad::DECIMAL(20, 0) * precio_unitario * (1 - coalesce(descuento_pct, 0.000)), 2) AS net
    FROM stg_pedido_item
    WHERE pedido_id IS NOT NULL AND linea IS NOT NULL AND net IS NOT NULL
    ORDER BY registrado_en DESC, mensaje_id DESC
)
SELECT pedido_id, cliente_id, estado, count(net) AS line_count, coalesce(sum(net), 0)::DECIMAL(24, 2) AS amount,
    if(count(mensaje_id) = 0, 'no header', if(line_count = 0, 'no lines', 'complete')) AS match_state
FROM headers
FULL JOIN lines USING (pedido_id)
WHERE borrado IS NOT TRUE
GROUP BY pedido_id, cliente_id, estado
