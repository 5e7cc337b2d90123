SELECT abc_class, count(*) AS customers,
    (round(1000 * count(*) / everyone) / 10)::DECIMAL(20, 1) AS customers_pct,
    round(sum(net) / 100)::DECIMAL(20, 0) AS revenue,
    round(sum(gain) / 100)::DECIMAL(20, 0) AS margin,
    (round(1000 * sum(gain) / all_gain) / 10)::DECIMAL(20, 1) AS margin_share_pct,
    round(sum(gain) / (100 * count(*)))::DECIMAL(20, 0) AS mean_margin
FROM customer_classes
GROUP BY abc_class, everyone, all_gain
