SELECT DISTINCT ON (cliente_id) cliente_id, razon_social, pedido_id, fecha AS first_purchase,
    round(net / 100)::DECIMAL(20, 0) AS amount
FROM order_tickets
ORDER BY fecha, pedido_id
