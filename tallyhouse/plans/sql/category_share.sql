SELECT categoria, count(DISTINCT producto_id) AS products,
    round(sum(net) / 100)::DECIMAL(20, 0) AS revenue,
    (round(1000 * sum(gain) / nullif(sum(net), 0)) / 10)::DECIMAL(20, 1) AS margin_pct,
    (round(1000 * sum(net) / nullif(sum(sum(net)) OVER (), 0)) / 10)::DECIMAL(20, 1) AS share_pct
FROM sale_lines
GROUP BY categoria
