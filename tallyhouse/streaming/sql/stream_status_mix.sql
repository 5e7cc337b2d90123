SELECT to_timestamp(floor(epoch(registrado_en) / 3600) * 3600) AS hour_start, count(*) AS messages,
    count(*) FILTER (state = 'entregado') AS delivered, count(*) FILTER (state = 'cancelado') AS cancelled,
    count(*) FILTER (state = 'pendiente') AS pending, count(*) FILTER (state = 'borrado') AS deleted,
    count(*) - count(state) AS unusable
FROM announced_states
GROUP BY ALL
