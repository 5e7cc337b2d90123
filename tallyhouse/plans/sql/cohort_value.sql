SELECT strftime(first_month, '%Y-%m') AS cohort, count(*) AS customers,
    (round(10 * sum(orders) / count(*)) / 10)::DECIMAL(20, 1) AS mean_orders,
    round(sum(net) / (100 * count(*)))::DECIMAL(20, 0) AS mean_revenue,
    round(sum(gain) / (100 * count(*)))::DECIMAL(20, 0) AS mean_margin,
    round(sum(gain) / 100)::DECIMAL(20, 0) AS total_margin
FROM customer_figures
JOIN cohort_activity USING (cliente_id)
WHERE months_on = 0
GROUP BY first_month
