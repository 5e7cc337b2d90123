SELECT categoria, (sum(net) * 0.01)::DECIMAL(20, 2) AS revenue
FROM line_cents
JOIN dim_producto USING (producto_id)
GROUP BY categoria
