-- The rows without a match in the table that they should meet.
SELECT
    (SELECT count(*) FROM fact_pedido ANTI JOIN dim_cliente USING (cliente_id)) AS orders_without_customer,
    (SELECT count(*) FROM fact_pedido_item ANTI JOIN dim_producto USING (producto_id)) AS lines_without_product,
    (SELECT count(*) FROM fact_pedido ANTI JOIN fact_pedido_item USING (pedido_id)) AS orders_without_lines
