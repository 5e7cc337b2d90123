SELECT pedido_id, last(state ORDER BY registrado_en, mensaje_id) AS state, max(registrado_en) AS changed_at,
    min(registrado_en) AS first_seen_at, min(registrado_en) FILTER (m.state = 'entregado') AS first_delivered_at,
    count(*) AS messages
FROM announced_states m
WHERE pedido_id IS NOT NULL AND m.state IS NOT NULL
GROUP BY pedido_id
