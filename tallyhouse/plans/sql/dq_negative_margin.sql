SELECT if(precio_unitario = 0, 'error de carga (precio 0)', 'descuento por debajo del costo') AS cause,
    count(*) AS line_count, round(sum(gain) / 100)::DECIMAL(20, 0) AS lost_margin
FROM line_cents
WHERE gain < 0
GROUP BY ALL
