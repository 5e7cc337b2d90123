SELECT cohort, m0 AS new_customers,
    (round(1000 * m1 / m0) / 10)::DECIMAL(20, 1) AS month_1_pct,
    if(lived >= 3, round(1000 * m3 / m0) / 10, NULL)::DECIMAL(20, 1) AS month_3_pct,
    if(lived >= 6, round(1000 * m6 / m0) / 10, NULL)::DECIMAL(20, 1) AS month_6_pct,
    if(lived >= 12, round(1000 * m12 / m0) / 10, NULL)::DECIMAL(20, 1) AS month_12_pct
FROM (SELECT *, date_diff('month', (cohort || '-01')::DATE, (SELECT max(month) FROM deliveries)) AS lived
    FROM cohort_counts)
