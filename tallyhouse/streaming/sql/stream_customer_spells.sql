WITH openings AS (
    SELECT DISTINCT cliente_id, fecha AS first_day
    FROM deliveries d
    WHERE NOT EXISTS (FROM deliveries e WHERE e.cliente_id = d.cliente_id AND d.fecha - e.fecha BETWEEN 1 AND 75)
)
SELECT d.cliente_id, first_day, max(fecha) AS last_day, count(*) AS orders, min(age) > 75 AS ended
FROM deliveries d
ASOF JOIN openings o ON o.cliente_id = d.cliente_id AND d.fecha >= o.first_day
GROUP BY ALL
