SELECT cliente_id, s.vendedor_id,
    row_number() OVER (PARTITION BY s.vendedor_id ORDER BY monetary DESC, cliente_id) AS call_order,
    c.razon_social, segment, recency_days, monetary, abc_class,
    cliente_id IN (SELECT cliente_id FROM alert_dormant) AS is_dormant, offer.producto_id AS suggested_producto_id
FROM rfm_scores c
JOIN latest_sellers s USING (cliente_id)
JOIN abc_customers USING (cliente_id)
LEFT JOIN next_product offer USING (cliente_id)
WHERE starts_with(segment, 'En riesgo')
