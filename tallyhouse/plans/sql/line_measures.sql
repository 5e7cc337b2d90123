SELECT *,
    (cantidad::DECIMAL(20, 0) * precio_unitario)::DECIMAL(14, 2) AS importe_bruto,
    round(cantidad::DECIMAL(20, 0) * precio_unitario * (1 - descuento_pct), 2)::DECIMAL(14, 2) AS importe_neto,
    round(cantidad::DECIMAL(20, 0) * (precio_unitario * (1 - descuento_pct) - costo_unitario), 2)::DECIMAL(14, 2)
        AS margen
FROM fact_pedido_item
