-- Each order message once, with the state that it announces, if any.
SELECT DISTINCT mensaje_id, registrado_en, pedido_id, if(borrado, 'borrado', code) AS state
FROM stg_pedido
LEFT JOIN listed_codes ON column_name = 'estado' AND folded = strip_accents(lower(estado))
