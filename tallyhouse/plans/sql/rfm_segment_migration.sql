SELECT coalesce(earlier.segment, 'sin base') AS segment_before, present.segment AS segment_now, count(*) AS customers,
    sum(monetary)::DECIMAL(20, 2) AS margin
FROM rfm_scores present
LEFT JOIN rfm_snapshots earlier ON earlier.cliente_id = present.cliente_id AND days_back = 90
GROUP BY ALL
