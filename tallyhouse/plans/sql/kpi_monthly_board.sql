SELECT m.anio_mes, m.orders, m.active_customers,
    round(m.net / 100)::DECIMAL(20, 0) AS revenue,
    round(m.net / (100 * m.orders))::DECIMAL(20, 0) AS mean_ticket,
    (round(1000 * m.gain / nullif(m.net, 0)) / 10)::DECIMAL(20, 1) AS margin_pct,
    (round(1000 * (m.net - one.net) / nullif(one.net, 0)) / 10)::DECIMAL(20, 1) AS mom_pct,
    (round(1000 * (m.net - twelve.net) / nullif(twelve.net, 0)) / 10)::DECIMAL(20, 1) AS yoy_pct,
    (SELECT round(sum(net) / (100 * count(*))) FROM month_figures WHERE m.place - place IN (0, 1, 2))::DECIMAL(20, 0)
        AS moving_avg_3m,
    (SELECT round(sum(net) / 100) FROM month_figures WHERE place <= m.place)::DECIMAL(20, 0) AS running_revenue
FROM month_figures m
LEFT JOIN month_figures one ON one.place = m.place - 1
LEFT JOIN month_figures twelve ON twelve.place = m.place - 12
