WITH centred AS (
    SELECT categoria, descuento_pct - avg(descuento_pct) OVER peers AS x,
        ln(cantidad) - avg(ln(cantidad)) OVER peers AS y,
        descuento_pct > min(descuento_pct) OVER peers AS differs
    FROM sale_lines
    WHERE cantidad > 0 AND precio_unitario > 0
    WINDOW peers AS (PARTITION BY categoria, canal)
)
SELECT categoria, count(*) AS line_count, exp(0.1 * sum(x * y) / sum(x * x)) AS quantity_factor
FROM centred
GROUP BY categoria
HAVING bool_or(differs)
