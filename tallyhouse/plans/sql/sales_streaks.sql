WITH days AS (SELECT DISTINCT fecha FROM deliveries)
SELECT opening.fecha AS first_day, min(closing.fecha) AS last_day, last_day - first_day + 1 AS streak_days
FROM days opening
JOIN days closing ON closing.fecha >= opening.fecha
WHERE opening.fecha - 1 NOT IN (FROM days) AND closing.fecha + 1 NOT IN (FROM days)
GROUP BY opening.fecha
ORDER BY streak_days DESC, first_day
LIMIT 3
