SELECT 'alert_board' AS report, row_number() OVER (ORDER BY priority) AS position,
    alert_type || '|' || entity_id AS row_key
FROM alert_board
UNION ALL
SELECT 'abc_customers', row_number() OVER (ORDER BY place), cliente_id::TEXT FROM abc_customers
UNION ALL
SELECT 'alert_sustained_decline', row_number() OVER (ORDER BY change_pct NULLS FIRST, producto_id), producto_id::TEXT
FROM alert_sustained_decline
UNION ALL
SELECT 'alert_dormant', row_number() OVER (ORDER BY monthly_margin DESC, cliente_id), cliente_id::TEXT
FROM alert_dormant
UNION ALL
SELECT 'alert_volume_drop', row_number() OVER (ORDER BY drop_amount DESC, cliente_id), cliente_id::TEXT
FROM alert_volume_drop
UNION ALL
SELECT 'alert_whitespace', row_number() OVER (ORDER BY opportunity DESC, cliente_id, categoria),
    cliente_id || '|' || categoria
FROM alert_whitespace
UNION ALL
SELECT 'low_margin_leaders', row_number() OVER (ORDER BY potential_margin DESC, producto_id), producto_id::TEXT
FROM low_margin_leaders
UNION ALL
SELECT 'next_product', row_number() OVER (ORDER BY score DESC, cliente_id), cliente_id::TEXT FROM next_product
UNION ALL
SELECT 'basket_pairs', row_number() OVER (ORDER BY lift DESC, together DESC, producto_id_a, producto_id_b),
    producto_id_a || '|' || producto_id_b
FROM basket_pairs
