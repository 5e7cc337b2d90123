WITH messages AS (
    SELECT DISTINCT ON (cliente_id, registrado_en) cliente_id, razon_social, code AS canal, zona, localidad, fecha_alta,
        coalesce(limite_credito, 0) AS limite_credito, registrado_en AS valid_from
    FROM stg_cliente m
    JOIN listed_codes ON column_name = 'canal' AND folded = strip_accents(lower(m.canal))
    WHERE cliente_id IS NOT NULL AND fecha_alta IS NOT NULL
        AND length(razon_social) <= 120 AND length(coalesce(zona, '')) <= 40 AND length(localidad) <= 60
    ORDER BY mensaje_id DESC
),
states AS (
    SELECT *, to_json((razon_social, canal, zona, localidad, fecha_alta, limite_credito))::TEXT AS said
    FROM (FROM messages UNION ALL BY NAME FROM dim_cliente)
    QUALIFY said IS DISTINCT FROM lag(said) OVER (PARTITION BY cliente_id ORDER BY valid_from NULLS FIRST)
)
SELECT cliente_id, (row_number() OVER by_time)::INT AS version_no, razon_social, canal, zona, localidad, fecha_alta,
    limite_credito, valid_from, lead(valid_from) OVER by_time AS valid_to, valid_to IS NULL AS is_current
FROM states
WINDOW by_time AS (PARTITION BY cliente_id ORDER BY valid_from NULLS FIRST)
