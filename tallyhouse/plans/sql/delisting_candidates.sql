SELECT p.producto_id, p.nombre AS producto, p.categoria, if(abc_class = 'C', 'class C', 'unsold') AS reason,
    (coalesce(net, 0) * 0.01)::DECIMAL(20, 2) AS revenue, coalesce(customers, 0) AS customers,
    (
        SELECT count(DISTINCT cliente_id)
        FROM sale_lines s
        JOIN customer_classes c USING (cliente_id)
        WHERE s.producto_id = p.producto_id AND c.abc_class = 'A'
    ) AS class_a_customers,
    last_sale
FROM dim_producto p
LEFT JOIN product_classes USING (producto_id)
WHERE coalesce(abc_class, 'C') = 'C'
