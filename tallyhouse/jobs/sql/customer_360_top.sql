SELECT cliente_id, razon_social, canal, localidad, orders, days_between_orders, idle_days, categories_unbought,
    round(revenue)::DECIMAL(20, 0) AS revenue, margin_pct
FROM customer_360
ORDER BY margin DESC, cliente_id
LIMIT 15
