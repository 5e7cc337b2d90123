-- Sales: the lines of delivered orders whose customer, seller and product exist.
SELECT l.*, strftime(l.fecha, '%Y-%m') AS anio_mes, c.razon_social, c.canal, c.localidad, c.zona,
    p.nombre AS producto, p.categoria, s.nombre AS vendedor, s.zona AS zona_vendedor
FROM delivered_lines l
JOIN dim_cliente c USING (cliente_id)
JOIN dim_vendedor s USING (vendedor_id)
JOIN dim_producto p USING (producto_id)
