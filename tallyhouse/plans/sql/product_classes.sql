-- Products along the cumulative revenue curve.
SELECT *, nullif(sum(net) OVER (), 0) AS all_net,
    100 * sum(net) OVER (ORDER BY net DESC, producto_id) / all_net AS share,
    if(share <= 80, 'A', if(share <= 95, 'B', 'C')) AS abc_class
FROM product_figures
