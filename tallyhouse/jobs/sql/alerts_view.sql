SELECT cliente_id, rule[1] AS alert_type, rule[2] AS severity, razon_social AS entity, rule[3] AS context,
    rule[4] AS action,
    round(at_stake / 24)::DECIMAL(20, 0) AS monthly_impact
FROM customer_360, LATERAL (VALUES
    (['Cliente dormido', 'alta', canal, 'Contactar esta semana'], margin, margin > 0 AND idle_days > 75),
    (['Baja frecuencia de compra', 'media', canal, 'Revisar cobertura del vendedor'], margin,
        orders >= 3 AND days_between_orders > 45),
    (['Descuento por encima de política', 'media', canal, 'Revisar condición comercial'], revenue * mean_discount,
        mean_discount > 0.09),
    (['Cliente sin zona asignada', 'baja', localidad, 'Completar ficha en el ERP'], 0, zona IS NULL)
) rules (rule, at_stake, applies)
WHERE applies
