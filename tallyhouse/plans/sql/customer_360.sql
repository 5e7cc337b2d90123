SELECT * EXCLUDE (net, gain, discounts, lines),
    (net * 0.01)::DECIMAL(20, 2) AS revenue,
    (gain * 0.01)::DECIMAL(20, 2) AS margin,
    (round(10000 * discounts / lines) / 10000)::DECIMAL(6, 4) AS mean_discount,
    (round(net / orders) / 100)::DECIMAL(20, 2) AS mean_ticket,
    (round(10000 * gain / nullif(net, 0)) / 100)::DECIMAL(20, 2) AS margin_pct,
    (round(10 * (last_purchase - first_purchase) / nullif(orders - 1, 0)) / 10)::DECIMAL(8, 1) AS days_between_orders,
    (SELECT count(DISTINCT categoria) FROM dim_producto) - categories AS categories_unbought
FROM customer_figures
