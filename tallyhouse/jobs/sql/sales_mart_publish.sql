SELECT fecha, d.anio_mes, d.dia_semana, es_feriado, count(pedido_id) AS line_count,
    count(DISTINCT pedido_id) FILTER (estado = 'entregado') AS orders,
    count(DISTINCT cliente_id) FILTER (estado = 'entregado') AS active_customers,
    sum(if(estado = 'entregado', cantidad, 0))::BIGINT AS units,
    sum(if(estado = 'entregado', importe_neto, 0))::DECIMAL(20, 2) AS revenue,
    sum(if(estado = 'entregado', margen, 0))::DECIMAL(20, 2) AS margin
FROM calendar_dim d
LEFT JOIN sales_wide USING (fecha)
GROUP BY ALL
