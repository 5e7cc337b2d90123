SELECT producto_id, producto, categoria, units,
    round(net / 100)::DECIMAL(20, 0) AS revenue,
    round(gain / 100)::DECIMAL(20, 0) AS margin,
    (round(1000 * gain / nullif(net, 0)) / 10)::DECIMAL(20, 1) AS margin_pct,
    (round(10000 * net / nullif(sum(net) OVER (), 0)) / 100)::DECIMAL(20, 2) AS share_pct
FROM product_figures
ORDER BY revenue DESC, producto_id
LIMIT 15
