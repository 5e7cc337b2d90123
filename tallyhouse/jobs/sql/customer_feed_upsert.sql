WITH winners AS (
    SELECT DISTINCT ON (cliente_id) cliente_id, razon_social, code AS canal, zona, localidad, fecha_alta,
        coalesce(limite_credito, 0) AS limite_credito
    FROM stg_cliente m
    JOIN listed_codes ON column_name = 'canal' AND folded = strip_accents(lower(m.canal))
    WHERE cliente_id IS NOT NULL AND fecha_alta IS NOT NULL
        AND length(razon_social) <= 120 AND length(coalesce(zona, '')) <= 40 AND length(localidad) <= 60
    ORDER BY registrado_en DESC, mensaje_id DESC
)
SELECT *, if(cliente_id IN (SELECT cliente_id FROM dim_cliente), 'updated', 'inserted') AS outcome FROM winners
UNION ALL
SELECT *, 'kept' FROM dim_cliente ANTI JOIN winners USING (cliente_id)
