WITH bought AS (SELECT DISTINCT cliente_id, producto_id FROM delivered_lines),
best AS (
    SELECT cliente_id, b AS producto_id, sum(together)::BIGINT AS score
    FROM bought
    JOIN line_pairs ON a = bought.producto_id AND together >= 20
    ANTI JOIN (SELECT cliente_id, producto_id AS b FROM bought) USING (cliente_id, b)
    GROUP BY cliente_id, b
    QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY score DESC, b) = 1
)
SELECT cliente_id, razon_social, canal, producto_id, nombre AS producto, categoria, score
FROM best
JOIN dim_cliente USING (cliente_id)
JOIN dim_producto USING (producto_id)
