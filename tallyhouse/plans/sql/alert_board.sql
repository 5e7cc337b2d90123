WITH findings (alert_type, entity_id, entity, action, at_stake) AS (
    SELECT 'Cliente dormido', cliente_id, razon_social, 'Contactar en la semana', gain
    FROM customer_figures
    WHERE gain > 0 AND idle_days > 75
    UNION ALL
    SELECT 'Producto con margen negativo', producto_id, nombre, 'Revisar precio de lista y descuentos', -sum(gain)
    FROM delivered_lines
    JOIN dim_producto USING (producto_id)
    WHERE precio_unitario > 0
    GROUP BY ALL
    HAVING sum(gain) < 0
    UNION ALL
    SELECT 'Descuento excesivo', cliente_id, razon_social, 'Revisar condición comercial con el vendedor',
        sum(gross - net)
    FROM delivered_lines
    JOIN dim_cliente USING (cliente_id)
    GROUP BY ALL
    HAVING sum(descuento_pct - 0.09) > 0
)
SELECT * EXCLUDE (at_stake), round(at_stake / 2400)::DECIMAL(20, 0) AS monthly_impact,
    row_number() OVER (ORDER BY at_stake DESC, alert_type, entity_id) AS priority
FROM findings
