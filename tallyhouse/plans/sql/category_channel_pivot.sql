SELECT categoria,
    round(sum(net) FILTER (canal = 'Kiosco') / 100)::DECIMAL(20, 0) AS kiosco,
    round(sum(net) FILTER (canal = 'Almacén') / 100)::DECIMAL(20, 0) AS almacen,
    round(sum(net) FILTER (canal = 'Autoservicio') / 100)::DECIMAL(20, 0) AS autoservicio,
    round(sum(net) FILTER (canal = 'Minimercado') / 100)::DECIMAL(20, 0) AS minimercado,
    round(sum(net) FILTER (canal = 'Supermercado') / 100)::DECIMAL(20, 0) AS supermercado,
    round(sum(net) / 100)::DECIMAL(20, 0) AS total
FROM sale_lines
GROUP BY categoria
