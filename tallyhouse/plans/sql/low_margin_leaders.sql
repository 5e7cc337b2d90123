SELECT producto_id, producto, categoria, round(net / 100)::DECIMAL(20, 0) AS revenue,
    (round(1000 * gain / net) / 10)::DECIMAL(20, 1) AS margin_pct,
    (round(1000 * all_gain / all_net) / 10)::DECIMAL(20, 1) AS company_margin_pct,
    (round(1000 * (gain * all_net - all_gain * net) / (net * all_net)) / 10)::DECIMAL(20, 1) AS gap_points,
    round((all_gain * net - gain * all_net) / (100 * all_net))::DECIMAL(20, 0) AS potential_margin
FROM (
    SELECT *, sum(net) OVER () AS all_net, sum(gain) OVER () AS all_gain
    FROM product_figures
    QUALIFY ntile(4) OVER (ORDER BY net, producto_id) = 4
)
WHERE gain / nullif(net, 0) < all_gain / nullif(all_net, 0)
