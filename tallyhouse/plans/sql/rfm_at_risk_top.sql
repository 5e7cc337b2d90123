SELECT cliente_id, razon_social, canal, localidad, recency_days, frequency, round(monetary)::DECIMAL(20, 0) AS margin,
    round(100 * monetary / 2400)::DECIMAL(20, 0) AS monthly_margin, last_purchase
FROM rfm_scores
WHERE r <= 2 AND f >= 3
ORDER BY monetary DESC, cliente_id
LIMIT 20
