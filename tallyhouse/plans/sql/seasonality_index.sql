SELECT mes, nombre_mes, round(net / 100)::DECIMAL(20, 0) AS revenue,
    (round(1000 * net / nullif(sum(net) OVER (), 0)) / 10)::DECIMAL(20, 1) AS share_pct,
    round(100 * net * count(*) OVER () / nullif(sum(net) OVER (), 0))::DECIMAL(20, 0) AS seasonal_index
FROM (SELECT mes, nombre_mes, sum(net) AS net FROM sale_lines JOIN calendar_dim USING (fecha) GROUP BY ALL)
