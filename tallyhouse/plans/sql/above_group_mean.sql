SELECT cliente_id, razon_social, canal, round(net / 100)::DECIMAL(20, 0) AS revenue,
    round(peer_net / (100 * peers))::DECIMAL(20, 0) AS canal_mean,
    (round(1000 * (net * peers - peer_net) / nullif(peer_net, 0)) / 10)::DECIMAL(20, 1) AS above_mean_pct
FROM (SELECT *, sum(net) OVER (PARTITION BY canal) AS peer_net, count(*) OVER (PARTITION BY canal) AS peers
    FROM customer_figures)
WHERE net > peer_net / peers
