SELECT cliente_id, razon_social, canal,
    round(earlier / 300)::DECIMAL(20, 0) AS prior_quarter_mean,
    round(lately / 100)::DECIMAL(20, 0) AS last_quarter,
    (round(1000 * (3 * lately - earlier) / earlier) / 10)::DECIMAL(20, 1) AS change_pct,
    round((earlier - 3 * lately) / 300)::DECIMAL(20, 0) AS drop_amount
FROM (
    SELECT cliente_id, razon_social, canal, sum(net) FILTER (age <= 89) AS lately,
        sum(net) FILTER (age BETWEEN 90 AND 359) AS earlier
    FROM sale_lines
    GROUP BY ALL
)
WHERE lately > 0 AND earlier > 0 AND 30 * lately < 6 * earlier
