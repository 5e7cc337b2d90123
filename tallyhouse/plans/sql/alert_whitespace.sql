SELECT cliente_id, categoria, razon_social, canal, opportunity
FROM customer_figures
JOIN (
    SELECT canal, categoria, round(sum(net) / (100 * count(DISTINCT cliente_id)))::DECIMAL(20, 0) AS opportunity
    FROM sale_lines
    GROUP BY ALL
) USING (canal)
ANTI JOIN sale_lines USING (cliente_id, categoria)
WHERE (SELECT max(fecha) FROM fact_pedido) - last_purchase < 90
