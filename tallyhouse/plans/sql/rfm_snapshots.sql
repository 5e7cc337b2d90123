-- Scores and segments from the sales that are at least 0 and at least 90 days old.
WITH totals AS (
    SELECT days_back, cliente_id, min(age) AS idle, count(DISTINCT pedido_id) AS orders, sum(gain) AS gain
    FROM (SELECT *, unnest([0, 90]) AS days_back FROM sale_lines)
    WHERE age >= days_back
    GROUP BY ALL
),
by_r AS (SELECT *, row_number() OVER (PARTITION BY days_back ORDER BY idle DESC, cliente_id) AS r_place FROM totals),
by_f AS (SELECT *, row_number() OVER (PARTITION BY days_back ORDER BY orders, r_place) AS f_place FROM by_r),
scores AS (
    SELECT days_back, cliente_id,
        ntile(5) OVER (PARTITION BY days_back ORDER BY r_place)::INT AS r,
        ntile(5) OVER (PARTITION BY days_back ORDER BY f_place)::INT AS f,
        ntile(5) OVER (PARTITION BY days_back ORDER BY gain, f_place)::INT AS m
    FROM by_f
)
SELECT *, concat(r, f, m) AS code,
    CASE
        WHEN code GLOB '[45][45][45]' THEN 'Campeones'
        WHEN code GLOB '[345][345][345]' THEN 'Leales'
        WHEN code GLOB '[45][12]?' THEN 'Nuevos / Prometedores'
        WHEN code GLOB '[12][45][45]' THEN 'En riesgo (alto valor)'
        WHEN code GLOB '[12][345]?' THEN 'En riesgo'
        WHEN code GLOB '[12]??' THEN 'Dormidos'
        ELSE 'Ocasionales'
    END AS segment
FROM scores
