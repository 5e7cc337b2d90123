SELECT cliente_id, place, razon_social, canal, localidad,
    round(net / 100)::DECIMAL(20, 0) AS revenue,
    round(gain / 100)::DECIMAL(20, 0) AS margin,
    (round(1000 * gain_so_far / all_gain) / 10)::DECIMAL(20, 1) AS cum_margin_pct,
    (round(1000 * place / everyone) / 10)::DECIMAL(20, 1) AS cum_customers_pct,
    abc_class
FROM customer_classes
