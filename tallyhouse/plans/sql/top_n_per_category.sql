SELECT producto_id, categoria, row_number() OVER (PARTITION BY categoria ORDER BY net DESC, producto_id) AS place,
    producto,
    round(net / 100)::DECIMAL(20, 0) AS revenue,
    (round(1000 * net / nullif(sum(net) OVER (PARTITION BY categoria), 0)) / 10)::DECIMAL(20, 1) AS category_share_pct
FROM product_figures
QUALIFY place <= 3
