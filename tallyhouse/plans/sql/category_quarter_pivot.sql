SELECT categoria,
    round(sum(net) FILTER (quarter(fecha) = 1) / 100)::DECIMAL(20, 0) AS q1,
    round(sum(net) FILTER (quarter(fecha) = 2) / 100)::DECIMAL(20, 0) AS q2,
    round(sum(net) FILTER (quarter(fecha) = 3) / 100)::DECIMAL(20, 0) AS q3,
    round(sum(net) FILTER (quarter(fecha) = 4) / 100)::DECIMAL(20, 0) AS q4
FROM sale_lines
GROUP BY categoria
