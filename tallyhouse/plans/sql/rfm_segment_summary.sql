SELECT segment, count(*) AS customers,
    (round(1000 * count(*) / (SELECT count(*) FROM customer_figures)) / 10)::DECIMAL(20, 1) AS customers_pct,
    round(sum(recency_days) / count(*))::DECIMAL(20, 0) AS mean_recency_days,
    (round(10 * sum(frequency) / count(*)) / 10)::DECIMAL(20, 1) AS mean_orders,
    round(sum(monetary))::DECIMAL(20, 0) AS margin,
    (round(100000 * sum(monetary) / (SELECT nullif(sum(gain), 0) FROM customer_figures)) / 10)::DECIMAL(20, 1)
        AS margin_share_pct,
    MAP {
        'Campeones': 'Sostener: atención preferencial, primero en stock escaso',
        'Leales': 'Crecer: cross-sell de categorías que no compra',
        'Nuevos / Prometedores': 'Consolidar: seguimiento en los primeros 90 días',
        'En riesgo (alto valor)': 'URGENTE: llamada del jefe de ventas esta semana',
        'En riesgo': 'Recuperar: promo puntual y visita del vendedor',
        'Dormidos': 'Reactivar o depurar de la cartera',
        'Ocasionales': 'Mantener con esfuerzo bajo'
    }[segment] AS action
FROM rfm_scores
GROUP BY segment
