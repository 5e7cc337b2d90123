SELECT r, count(*) FILTER (f = 1) AS f1, count(*) FILTER (f = 2) AS f2, count(*) FILTER (f = 3) AS f3,
    count(*) FILTER (f = 4) AS f4, count(*) FILTER (f = 5) AS f5, count(*) AS total
FROM rfm_scores
GROUP BY r
