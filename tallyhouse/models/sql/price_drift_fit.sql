SELECT producto_id, count(*) AS line_count, exp(regr_intercept(y, x)) AS base_price,
    exp(regr_slope(y, x)) AS monthly_factor
FROM (
    SELECT producto_id, date_diff('month', DATE '2024-09-01', month) AS x, ln(precio_unitario) AS y
    FROM sale_lines
    WHERE precio_unitario > 0
)
GROUP BY producto_id
HAVING count(DISTINCT x) > 1
