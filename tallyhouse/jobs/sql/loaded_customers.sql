-- The customers that a full load accepts, with their shop type as listed.
SELECT cliente_id, razon_social, code AS canal, zona
FROM dim_cliente c
JOIN listed_codes ON column_name = 'canal' AND folded = strip_accents(lower(c.canal))
