SELECT producto_id, producto, categoria,
    sold[4] AS units_3_back, sold[3] AS units_2_back, sold[2] AS units_1_back, sold[1] AS units_now,
    (round(1000 * (sold[1] - sold[4]) / nullif(sold[4], 0)) / 10)::DECIMAL(20, 1) AS change_pct
FROM (
    SELECT producto_id, producto, categoria, max(month) AS month, list(units ORDER BY month DESC) AS sold
    FROM product_month_figures
    GROUP BY ALL
)
WHERE month = (SELECT max(month) FROM sale_lines) AND sold[1] < sold[2] AND sold[2] < sold[3] AND sold[3] < sold[4]
