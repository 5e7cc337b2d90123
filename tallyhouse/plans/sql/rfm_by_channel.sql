SELECT canal, count(*) AS customers, count(*) FILTER (least(r, f, m) >= 4) AS champions,
    count(*) FILTER (r <= 2 AND f >= 3) AS at_risk, count(*) FILTER (r <= 2 AND f <= 2) AS dormant,
    round(100 * sum(monetary) / (100 * customers))::DECIMAL(20, 0) AS mean_margin,
    (round(1000 * at_risk / customers) / 10)::DECIMAL(20, 1) AS at_risk_pct
FROM rfm_scores
GROUP BY canal
