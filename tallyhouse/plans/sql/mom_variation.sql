SELECT m.anio_mes, round(m.net / 100)::DECIMAL(20, 0) AS revenue,
    round((m.net - base.net) / 100)::DECIMAL(20, 0) AS difference,
    (round(1000 * (m.net - base.net) / nullif(base.net, 0)) / 10)::DECIMAL(20, 1) AS change_pct
FROM month_figures m
LEFT JOIN month_figures base ON base.place = m.place - 1
