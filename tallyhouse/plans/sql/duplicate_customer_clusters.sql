-- Names are one edit apart if what they share at their starts and ends covers all but one code point of the longer.
WITH RECURSIVE cleaned AS (
    SELECT cliente_id,
        regexp_replace(trim(strip_accents(lower(COLUMNS('razon_social|localidad'))), ' '), ' +', ' ', 'g') AS "\0"
    FROM dim_cliente
),
neighbours AS (
    SELECT one.cliente_id AS a, other.cliente_id AS b, one.razon_social AS x, other.razon_social AS y,
        greatest(length(x), length(y)) AS longer
    FROM cleaned one
    JOIN cleaned other USING (localidad)
    WHERE abs(length(x) - length(y)) <= 1 AND levenshtein(x, y) <= 4
),
linked AS (
    SELECT a, b
    FROM neighbours
    WHERE x = y OR list_bool_or([left(x, n) = left(y, n)
        AND right(x, longer - n - 1) = right(y, longer - n - 1) FOR n IN range(longer)])
),
reached (cliente_id, twin) AS (
    SELECT cliente_id, cliente_id FROM dim_cliente
    UNION
    SELECT cliente_id, b FROM reached JOIN linked ON a = twin
)
SELECT cliente_id, razon_social, min(twin) AS master_cliente_id, count(*) AS cluster_size
FROM reached
JOIN dim_cliente USING (cliente_id)
GROUP BY ALL
