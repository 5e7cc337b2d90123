-- The loaded lines after their feed. Only lines of the updated orders stand.
WITH priced AS (
    SELECT *, cantidad::DECIMAL(20, 0) * precio_unitario AS gross, round(gross * (1 - descuento_pct), 2) AS net,
        round(gross * (1 - descuento_pct) - cantidad::DECIMAL(20, 0) * costo_unitario, 2) AS gain
    FROM (SELECT * REPLACE (coalesce(descuento_pct, 0)::DECIMAL(4, 3) AS descuento_pct) FROM stg_pedido_item)
),
winners AS (
    SELECT DISTINCT ON (pedido_id, linea) pedido_id, linea, producto_id, cantidad, net AS importe_neto, gain AS margen
    FROM priced
    SEMI JOIN dim_producto USING (producto_id)
    WHERE COLUMNS(*) IS NOT NULL AND greatest(abs(gross), abs(net), abs(gain)) < 1000000000000
    ORDER BY registrado_en DESC, mensaje_id DESC
)
FROM (FROM winners UNION ALL FROM loaded_lines ANTI JOIN winners USING (pedido_id, linea))
SEMI JOIN updated_orders USING (pedido_id)
