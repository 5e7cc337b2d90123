WITH category_months AS (SELECT categoria, month, sum(net) AS net FROM product_month_figures GROUP BY ALL),
effects AS (
    SELECT p.categoria, p.month, sum(p.net - base.net) AS change,
        sum(round(base.net * (p.units - base.units) / base.units)::HUGEINT) AS volume
    FROM product_month_figures p
    JOIN product_month_figures base ON base.producto_id = p.producto_id AND base.month = p.month - INTERVAL 1 YEAR
    WHERE p.units > 0 AND base.units > 0
    GROUP BY ALL
)
SELECT c.categoria, strftime(c.month, '%Y-%m') AS anio_mes,
    (base.net * 0.01)::DECIMAL(20, 2) AS base_revenue,
    (c.net * 0.01)::DECIMAL(20, 2) AS revenue,
    (coalesce(volume, 0) * 0.01)::DECIMAL(20, 2) AS volume_effect,
    (coalesce(change - volume, 0) * 0.01)::DECIMAL(20, 2) AS price_effect,
    (revenue - base_revenue - volume_effect - price_effect)::DECIMAL(20, 2) AS assortment_effect
FROM category_months c
LEFT JOIN effects USING (categoria, month)
JOIN category_months base ON base.categoria = c.categoria AND base.month = c.month - INTERVAL 1 YEAR
