SELECT count(*) AS customer_count, count(zona) AS with_zone, customer_count - with_zone AS without_zone,
    (round(10000 * without_zone / nullif(customer_count, 0)) / 100)::DECIMAL(20, 2) AS without_zone_pct
FROM dim_cliente
