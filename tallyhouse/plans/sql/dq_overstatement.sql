SELECT round(sum(importe_neto))::DECIMAL(20, 0) AS unfiltered_total,
    round(sum(importe_neto) FILTER (billable))::DECIMAL(20, 0) AS delivered_total,
    round(sum(importe_neto) FILTER (NOT billable))::DECIMAL(20, 0) AS overstatement,
    (round(1000000 * sum(if(billable, 0, importe_neto)) / nullif(100 * sum(importe_neto), 0)) / 100)::DECIMAL(20, 2)
        AS error_pct
FROM (SELECT importe_neto, estado = 'entregado' AS billable FROM sales_wide)
