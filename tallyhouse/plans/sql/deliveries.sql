-- Delivered orders, each with its month and its age in days on the day of the latest one.
SELECT *, date_trunc('month', fecha)::DATE AS month, (max(fecha) OVER () - fecha)::INT AS age
FROM fact_pedido
WHERE estado = 'entregado'
