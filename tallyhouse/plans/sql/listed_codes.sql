-- The allowed values of each code column, with their spelling in lower case and without accents.
SELECT *, strip_accents(lower(code)) AS folded
FROM (
    SELECT 'canal' AS column_name,
        unnest(['Kiosco', 'Almacén', 'Autoservicio', 'Minimercado', 'Supermercado', 'Distribuidor']) AS code
    UNION ALL SELECT 'canal_venta', unnest(['Preventa', 'WhatsApp', 'Mostrador', 'Web'])
    UNION ALL SELECT 'estado', unnest(['entregado', 'cancelado', 'pendiente'])
)
