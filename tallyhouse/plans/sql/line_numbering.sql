SELECT pedido_id,
    row_number() OVER (
        PARTITION BY pedido_id
        ORDER BY producto_id, cantidad NULLS FIRST, precio_unitario NULLS FIRST, descuento_pct NULLS FIRST,
            costo_unitario NULLS FIRST
    )::INT AS linea,
    * EXCLUDE (pedido_id)
FROM (SELECT DISTINCT * EXCLUDE (mensaje_id, registrado_en, linea) FROM stg_pedido_item)
WHERE pedido_id IS NOT NULL AND producto_id IS NOT NULL
