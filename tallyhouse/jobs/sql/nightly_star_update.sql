WITH counts AS (
    SELECT cliente_id, count(DISTINCT pedido_id) AS all_orders, count(linea) AS all_lines
    FROM updated_orders LEFT JOIN updated_lines USING (pedido_id)
    GROUP BY ALL
),
figures AS (
    SELECT cliente_id, min(fecha) AS first_purchase, max(fecha) AS last_purchase,
        ((SELECT max(fecha) FROM updated_orders WHERE estado = 'entregado') - max(fecha))::INT AS idle_days,
        count(DISTINCT pedido_id) AS orders, count(DISTINCT producto_id) AS products, sum(cantidad)::BIGINT AS units,
        sum(importe_neto)::DECIMAL(20, 2) AS revenue, sum(margen)::DECIMAL(20, 2) AS margin
    FROM updated_orders JOIN updated_lines USING (pedido_id)
    WHERE estado = 'entregado'
    GROUP BY cliente_id
)
SELECT c.*, coalesce(all_orders, 0) AS stored_orders, coalesce(all_lines, 0) AS stored_lines,
    figures.* EXCLUDE (cliente_id)
FROM updated_customers c
LEFT JOIN counts USING (cliente_id)
LEFT JOIN figures USING (cliente_id)
