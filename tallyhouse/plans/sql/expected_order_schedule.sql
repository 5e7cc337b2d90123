WITH visits AS (
    SELECT *, unnest(generate_series(1, expected_orders)) AS visit_no
    FROM (SELECT *, greatest(1, round(30 * orders / window_days))::BIGINT AS expected_orders FROM activity_window
        WHERE idle_days <= 75)
)
SELECT cliente_id, visit_no, window_start, expected_orders, if(isodow(due) = 7, due + 1, due) AS planned_date
FROM (SELECT *, window_end + ceil(30 * visit_no / expected_orders)::INT AS due FROM visits)
