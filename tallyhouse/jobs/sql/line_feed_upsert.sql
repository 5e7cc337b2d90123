WITH priced AS (
    SELECT *, cantidad::DECIMAL(20, 0) * precio_unitario AS gross, round(gross * (1 - descuento_pct), 2) AS net,
        round(gross * (1 - descuento_pct) - cantidad::DECIMAL(20, 0) * costo_unitario, 2) AS gain
    FROM (SELECT * REPLACE (coalesce(descuento_pct, 0)::DECIMAL(4, 3) AS descuento_pct) FROM stg_pedido_item)
),
winners AS (
    SELECT DISTINCT ON (pedido_id, linea) *
    FROM priced
    SEMI JOIN dim_producto USING (producto_id)
    WHERE COLUMNS(*) IS NOT NULL AND greatest(abs(gross), abs(net), abs(gain)) < 1000000000000
        AND pedido_id IN (SELECT pedido_id FROM fact_pedido UNION SELECT pedido_id FROM stg_pedido)
    ORDER BY registrado_en DESC, mensaje_id DESC
)
SELECT w.* EXCLUDE (mensaje_id, registrado_en, gross, net, gain),
    gross::DECIMAL(14, 2) AS importe_bruto, net::DECIMAL(14, 2) AS importe_neto, gain::DECIMAL(14, 2) AS margen,
    if(earlier.linea IS NULL, 'inserted', 'updated') AS outcome,
    (net - coalesce(earlier.importe_neto, 0))::DECIMAL(20, 2) AS net_change
FROM winners w
LEFT JOIN line_measures earlier USING (pedido_id, linea)
