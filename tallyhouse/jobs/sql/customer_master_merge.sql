WITH merged AS (
    SELECT master_cliente_id, max(last_purchase) AS latest, sum(frequency)::BIGINT AS orders, sum(monetary) AS gain
    FROM rfm_scores JOIN duplicate_customer_clusters USING (cliente_id)
    GROUP BY ALL
),
scored AS (
    SELECT *, ntile(5) OVER (ORDER BY latest, master_cliente_id) AS r,
        ntile(5) OVER (ORDER BY orders, latest, master_cliente_id) AS f,
        ntile(5) OVER (ORDER BY gain, orders, latest, master_cliente_id) AS m
    FROM merged
),
standing AS (
    SELECT master_cliente_id, orders AS frequency_after, gain::DECIMAL(20, 2) AS monetary_after,
        CASE
            WHEN least(r, f, m) >= 4 THEN 'Campeones'
            WHEN least(r, f, m) >= 3 THEN 'Leales'
            WHEN r >= 4 AND f <= 2 THEN 'Nuevos / Prometedores'
            WHEN r > 2 THEN 'Ocasionales'
            WHEN least(f, m) >= 4 THEN 'En riesgo (alto valor)'
            ELSE if(f >= 3, 'En riesgo', 'Dormidos')
        END AS segment_after
    FROM scored
)
SELECT cliente_id, master_cliente_id,
    (SELECT count(*) FROM fact_pedido o WHERE o.cliente_id = c.cliente_id AND o.cliente_id <> c.master_cliente_id)
        AS orders_moved,
    frequency AS frequency_before, monetary AS monetary_before, segment AS segment_before,
    frequency_after, monetary_after, segment_after
FROM duplicate_customer_clusters c
LEFT JOIN rfm_scores USING (cliente_id)
LEFT JOIN standing USING (master_cliente_id)
