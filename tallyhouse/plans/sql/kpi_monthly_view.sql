SELECT anio_mes, year(month)::INT AS anio, month(month)::INT AS mes, orders, active_customers, units,
    (gross * 0.01)::DECIMAL(20, 2) AS gross_revenue,
    (net * 0.01)::DECIMAL(20, 2) AS revenue,
    ((gross - net) * 0.01)::DECIMAL(20, 2) AS discounts,
    (gain * 0.01)::DECIMAL(20, 2) AS margin,
    (round(10000 * gain / nullif(net, 0)) / 100)::DECIMAL(20, 2) AS margin_pct,
    (round(net / orders) / 100)::DECIMAL(20, 2) AS mean_ticket
FROM month_figures
