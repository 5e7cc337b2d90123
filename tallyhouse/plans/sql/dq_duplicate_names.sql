SELECT min(cliente_id) AS first_cliente_id, arg_min(razon_social, cliente_id) AS razon_social, count(*) AS customers,
    string_agg(cliente_id, ',' ORDER BY cliente_id) AS ids, string_agg(DISTINCT town, ',' ORDER BY town) AS towns
FROM (
    SELECT *, strip_accents(lower(razon_social)) AS folded,
        min(localidad) OVER (PARTITION BY folded, strip_accents(lower(localidad))) AS town
    FROM dim_cliente
)
GROUP BY folded
HAVING customers > 1
