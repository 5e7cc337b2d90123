SELECT dayofweek(fecha)::INT AS dia_semana,
    split('domingo lunes martes miércoles jueves viernes sábado', ' ')[dayofweek(fecha) + 1] AS nombre_dia,
    count(*) AS inactive_days
FROM model_days
ANTI JOIN fact_pedido USING (fecha)
GROUP BY ALL
