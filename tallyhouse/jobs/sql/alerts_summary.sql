SELECT alert_type, severity, count(*) AS cases, sum(monthly_impact)::DECIMAL(20, 0) AS monthly_impact
FROM alerts_view
GROUP BY ALL
