SELECT fecha, year(fecha)::INT AS anio, month(fecha)::INT AS mes, day(fecha)::INT AS dia,
    quarter(fecha)::INT AS trimestre, strftime(fecha, '%Y-%m') AS anio_mes,
    split('enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre', ' ')[mes]
        AS nombre_mes,
    dayofweek(fecha)::INT AS dia_semana,
    split('domingo lunes martes miércoles jueves viernes sábado', ' ')[dia_semana + 1] AS nombre_dia,
    isodow(fecha) >= 6 AS es_fin_semana,
    strftime(fecha, '%m-%d') IN split('01-01 03-24 04-02 05-01 05-25 06-20 07-09 08-17 10-12 11-20 12-08 12-25', ' ')
        AS es_feriado
FROM (
    SELECT unnest(generate_series(date_trunc('month', min(fecha)), last_day(max(fecha)), INTERVAL 1 DAY))::DATE AS fecha
    FROM fact_pedido
)
