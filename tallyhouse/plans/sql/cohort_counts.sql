SELECT strftime(first_month, '%Y-%m') AS cohort,
    count(*) FILTER (months_on = 0) AS m0, count(*) FILTER (months_on = 1) AS m1, count(*) FILTER (months_on = 2) AS m2,
    count(*) FILTER (months_on = 3) AS m3, count(*) FILTER (months_on = 6) AS m6,
        count(*) FILTER (months_on = 12) AS m12
FROM cohort_activity
GROUP BY ALL
