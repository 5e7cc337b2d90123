-- Every order line with its three amounts in whole cents.
SELECT *, (importe_bruto * 100)::BIGINT AS gross, (importe_neto * 100)::BIGINT AS net, (margen * 100)::BIGINT AS gain
FROM line_measures
