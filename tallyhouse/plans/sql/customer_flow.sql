SELECT strftime(a.month, '%Y-%m') AS anio_mes, count(*) AS active, count(*) FILTER (a.months_on = 0) AS new_customers,
    if(active > new_customers, count(earlier.month), NULL) AS retained,
    active - new_customers - count(earlier.month) AS reactivated,
    active - count(later.month) AS leaving
FROM cohort_activity a
LEFT JOIN cohort_activity earlier ON earlier.cliente_id = a.cliente_id AND earlier.months_on = a.months_on - 1
LEFT JOIN cohort_activity later ON later.cliente_id = a.cliente_id AND later.months_on = a.months_on + 1
GROUP BY a.month
