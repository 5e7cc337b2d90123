SELECT abc_class, count(*) AS products,
    (round(1000 * count(*) / (SELECT count(*) FROM product_figures)) / 10)::DECIMAL(20, 1) AS products_pct,
    round(sum(net) / 100)::DECIMAL(20, 0) AS revenue,
    (round(1000 * sum(net) / all_net) / 10)::DECIMAL(20, 1) AS revenue_share_pct,
    sum(units)::BIGINT AS units
FROM product_classes
GROUP BY abc_class, all_net
