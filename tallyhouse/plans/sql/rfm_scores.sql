SELECT cliente_id, razon_social, canal, localidad, idle_days AS recency_days, orders AS frequency,
    (net * 0.01)::DECIMAL(20, 2) AS revenue, (gain * 0.01)::DECIMAL(20, 2) AS monetary, last_purchase,
    r, f, m, code::INT AS rfm_code, segment
FROM customer_figures
JOIN rfm_snapshots USING (cliente_id)
WHERE days_back = 0
