SELECT min(producto_id) AS first_producto_id, arg_min(nombre, producto_id) AS nombre, count(*) AS products,
    string_agg(producto_id, ',' ORDER BY producto_id) AS ids
FROM dim_producto p
GROUP BY strip_accents(lower(p.nombre))
HAVING products > 1
