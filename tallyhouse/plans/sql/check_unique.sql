WITH incoming (table_name, key_id, linea, mensaje_id, already_stored) AS (
    SELECT 'stg_cliente', cliente_id, 0::SMALLINT, mensaje_id, cliente_id IN (SELECT cliente_id FROM dim_cliente)
    FROM stg_cliente
    UNION ALL
    SELECT 'stg_pedido', pedido_id, 0::SMALLINT, mensaje_id, pedido_id IN (SELECT pedido_id FROM fact_pedido)
    FROM stg_pedido
    WHERE borrado IS NOT TRUE
    UNION ALL
    SELECT 'stg_pedido_item', pedido_id, linea, mensaje_id,
        EXISTS (FROM fact_pedido_item l WHERE l.pedido_id = m.pedido_id AND l.linea = m.linea)
    FROM stg_pedido_item m
)
SELECT table_name, key_id, linea, count(*) AS row_count, count(DISTINCT mensaje_id) AS messages, already_stored
FROM incoming
WHERE key_id IS NOT NULL AND linea IS NOT NULL
GROUP BY table_name, key_id, linea, already_stored
HAVING row_count > 1 OR already_stored
