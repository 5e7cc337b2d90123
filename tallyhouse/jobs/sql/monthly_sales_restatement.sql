WITH earlier AS (
    SELECT strftime(fecha, '%Y-%m') AS anio_mes, pedido_id, linea, importe_neto AS was
    FROM loaded_lines JOIN loaded_orders USING (pedido_id)
    WHERE estado = 'entregado'
),
later AS (
    SELECT strftime(fecha, '%Y-%m') AS anio_mes, pedido_id, linea, importe_neto AS became
    FROM updated_lines JOIN updated_orders USING (pedido_id)
    WHERE estado = 'entregado'
)
SELECT anio_mes, coalesce(sum(was), 0)::DECIMAL(20, 2) AS revenue_before,
    count(*) FILTER (was IS NULL) AS added_lines, sum(if(was IS NULL, became, 0))::DECIMAL(20, 2) AS added_revenue,
    count(*) FILTER (became IS NULL) AS removed_lines,
    sum(if(became IS NULL, was, 0))::DECIMAL(20, 2) AS removed_revenue,
    count(*) FILTER (was <> became) AS corrected_lines,
    coalesce(sum(became - was), 0)::DECIMAL(20, 2) AS corrected_revenue,
    coalesce(sum(became), 0)::DECIMAL(20, 2) AS revenue_after
FROM earlier FULL JOIN later USING (anio_mes, pedido_id, linea)
GROUP BY anio_mes
