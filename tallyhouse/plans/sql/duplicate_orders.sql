WITH contents AS (
    SELECT pedido_id, cliente_id, fecha, count(*) AS line_count, sum(importe_neto)::DECIMAL(20, 2) AS amount,
        list_sort(list(concat_ws(' ', producto_id, cantidad, precio_unitario, descuento_pct))) AS content
    FROM line_measures JOIN fact_pedido USING (pedido_id)
    WHERE estado = 'entregado'
    GROUP BY pedido_id, cliente_id, fecha
)
SELECT pedido_id, min(pedido_id) OVER alike AS original_pedido_id, cliente_id, fecha, count(*) OVER alike AS set_size,
    line_count, amount
FROM contents
WINDOW alike AS (PARTITION BY cliente_id, fecha, content)
QUALIFY pedido_id > original_pedido_id
