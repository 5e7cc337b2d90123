SELECT fecha, round(net / 100)::DECIMAL(20, 0) AS revenue,
    round(sum(net) OVER (ORDER BY fecha) / 100)::DECIMAL(20, 0) AS running_revenue
FROM (SELECT fecha, sum(net) AS net FROM sale_lines WHERE year(fecha) = 2025 GROUP BY fecha)
