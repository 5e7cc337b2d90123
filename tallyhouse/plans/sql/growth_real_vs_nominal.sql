SELECT m.anio_mes,
    (round(1000 * (m.net - base.net) / nullif(base.net, 0)) / 10)::DECIMAL(20, 1) AS revenue_change_pct,
    (round(1000 * (m.units - base.units) / nullif(base.units, 0)) / 10)::DECIMAL(20, 1) AS units_change_pct,
    CASE m.units > base.units WHEN true THEN 'crecimiento real' WHEN false THEN 'crecimiento solo nominal'
        ELSE 'sin base' END AS verdict
FROM month_figures m
LEFT JOIN month_figures base ON base.place = m.place - 12
