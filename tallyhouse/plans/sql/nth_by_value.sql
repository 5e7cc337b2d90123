SELECT cliente_id, razon_social, round(net / 100)::DECIMAL(20, 0) AS revenue
FROM customer_figures
QUALIFY dense_rank() OVER (ORDER BY net DESC) = 2
