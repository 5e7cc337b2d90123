WITH towns AS (
    SELECT canal, net, min(localidad) OVER town AS localidad, sum(net) OVER town AS town_net
    FROM customer_figures
    WINDOW town AS (PARTITION BY strip_accents(lower(localidad)))
)
SELECT localidad, canal, round(sum(net) / 100)::DECIMAL(20, 0) AS revenue,
    (round(1000 * sum(net) / nullif(town_net, 0)) / 10)::DECIMAL(20, 1) AS town_share_pct
FROM towns
GROUP BY localidad, canal, town_net
