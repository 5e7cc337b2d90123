SELECT a AS producto_id_a, b AS producto_id_b, one.nombre AS producto_a, other.nombre AS producto_b, together,
    (round(10000 * together / one.all_orders) / 100)::DECIMAL(20, 2) AS support_pct,
    (round(1000 * together / one.orders) / 10)::DECIMAL(20, 1) AS confidence_a_b_pct,
    (round(1000 * together / other.orders) / 10)::DECIMAL(20, 1) AS confidence_b_a_pct,
    (round(100 * together * one.all_orders / (one.orders * other.orders)) / 100)::DECIMAL(20, 2) AS lift
FROM line_pairs
JOIN product_orders one ON one.producto_id = a
JOIN product_orders other ON other.producto_id = b
WHERE a < b AND together >= 25
