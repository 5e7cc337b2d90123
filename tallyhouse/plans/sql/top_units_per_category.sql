SELECT producto_id, categoria, row_number() OVER (PARTITION BY categoria ORDER BY units DESC, producto_id) AS place,
    producto, units
FROM product_figures
QUALIFY place <= 2
