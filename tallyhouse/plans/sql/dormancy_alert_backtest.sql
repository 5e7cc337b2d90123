WITH days AS (SELECT DISTINCT cliente_id, fecha FROM fact_pedido WHERE estado = 'entregado'),
mondays AS (
    FROM (SELECT unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY))::DATE AS run_date FROM days)
    WHERE isodow(run_date) = 1
),
standing AS (
    SELECT run_date, cliente_id, count(*) FILTER (fecha <= run_date) AS purchases,
        min(fecha) AS earliest, max(fecha) FILTER (fecha <= run_date) AS latest,
        bool_or(fecha - run_date BETWEEN 1 AND 90) AS returned
    FROM (FROM days SEMI JOIN dim_cliente USING (cliente_id)), mondays
    GROUP BY ALL
),
verdicts AS (
    SELECT run_date, rule, returned, flag IS TRUE AS raised,
        lag(flag) OVER (PARTITION BY cliente_id, rule ORDER BY run_date) IS TRUE AS raised_before
    FROM standing, LATERAL (VALUES
        ('fixed', run_date - latest > 75),
        ('rhythm', purchases >= 5
            AND run_date - latest > greatest(30, 3 * floor((latest - earliest) / nullif(purchases - 1, 0) + 0.5)))
    ) rules (rule, flag)
)
SELECT run_date, rule, count(*) FILTER (raised) AS flagged,
    count(*) FILTER (raised AND NOT raised_before) AS newly_flagged,
    if(run_date + 90 <= (SELECT max(fecha) FROM days), count(*) FILTER (raised AND returned), NULL) AS came_back
FROM (SELECT run_date, unnest(['fixed', 'rhythm']) AS rule FROM mondays)
LEFT JOIN verdicts USING (run_date, rule)
GROUP BY run_date, rule
