-- The seller on each customer's latest order in any state.
SELECT DISTINCT ON (cliente_id) cliente_id, vendedor_id FROM fact_pedido ORDER BY fecha DESC, pedido_id DESC
