WITH rhythm AS (
    SELECT cliente_id, round(avg(gap))::INT AS usual_gap_days, min(age) AS idle
    FROM (
        SELECT *, lead(age) OVER (PARTITION BY cliente_id ORDER BY age) - age AS gap
        FROM (SELECT DISTINCT cliente_id, age FROM deliveries)
    )
    GROUP BY cliente_id
    HAVING count(*) >= 5
)
SELECT cliente_id, razon_social, canal, localidad, vendedor_id, nombre AS vendedor, usual_gap_days, idle AS idle_days,
    (round(10 * idle / usual_gap_days) / 10)::DECIMAL(20, 1) AS gap_multiple,
    round(gain / 2400)::DECIMAL(20, 0) AS monthly_margin
FROM rhythm
JOIN customer_figures USING (cliente_id)
JOIN latest_sellers USING (cliente_id)
JOIN dim_vendedor USING (vendedor_id)
WHERE idle > 30 AND idle > 3 * usual_gap_days
