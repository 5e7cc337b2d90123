SELECT count(*) AS order_count, count(*) FILTER (estado = 'entregado') AS delivered,
    count(*) FILTER (estado = 'cancelado') AS cancelled, count(*) FILTER (estado = 'pendiente') AS pending,
    (round(10000 * (order_count - delivered) / nullif(order_count, 0)) / 100)::DECIMAL(20, 2) AS not_billable_pct
FROM fact_pedido
