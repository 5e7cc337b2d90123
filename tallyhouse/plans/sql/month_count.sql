SELECT '2026-07' AS anio_mes, count(*) AS orders FROM fact_pedido WHERE strftime(fecha, '%Y-%m') = '2026-07'
