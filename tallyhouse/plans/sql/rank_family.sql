SELECT producto_id, producto, customers, row_number() OVER (ORDER BY customers DESC, producto_id) AS place,
    1 + (SELECT count(*) FROM product_figures WHERE customers > p.customers) AS shared_place,
    1 + (SELECT count(DISTINCT customers) FROM product_figures WHERE customers > p.customers) AS dense_place
FROM product_figures p
