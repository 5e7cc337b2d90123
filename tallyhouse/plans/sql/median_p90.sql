SELECT canal, count(*) AS orders, round(median(net) / 100)::DECIMAL(20, 0) AS median_ticket,
    round(list(net ORDER BY net)[ceil(0.9 * count(*))::BIGINT] / 100)::DECIMAL(20, 0) AS p90_ticket
FROM order_tickets
GROUP BY canal
