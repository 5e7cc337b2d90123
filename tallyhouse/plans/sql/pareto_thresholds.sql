SELECT target_pct, min(place) AS customers_needed,
    (round(1000 * min(place) / everyone) / 10)::DECIMAL(20, 1) AS customers_pct
FROM (SELECT *, unnest([50, 80, 90, 95]) AS target_pct FROM customer_classes)
WHERE 100 * gain_so_far / all_gain >= target_pct
GROUP BY target_pct, everyone
