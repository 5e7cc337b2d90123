SELECT 'kpi_monthly_board' AS report, 'kpis' AS report_set, count(*) AS row_count FROM kpi_monthly_board
UNION ALL SELECT 'growth_real_vs_nominal', 'kpis', count(*) FROM growth_real_vs_nominal
UNION ALL SELECT 'seasonality_index', 'kpis', count(*) FROM seasonality_index
UNION ALL SELECT 'weekday_profile', 'kpis', count(*) FROM weekday_profile
UNION ALL SELECT 'seller_scoreboard', 'kpis', count(*) FROM seller_scoreboard
UNION ALL SELECT 'top_products', 'products', count(*) FROM top_products
UNION ALL SELECT 'top_n_per_category', 'products', count(*) FROM top_n_per_category
UNION ALL SELECT 'rank_family', 'products', count(*) FROM rank_family
UNION ALL SELECT 'low_margin_leaders', 'products', count(*) FROM low_margin_leaders
UNION ALL SELECT 'category_channel_pivot', 'products', count(*) FROM category_channel_pivot
UNION ALL SELECT 'abc_customers', 'pareto', count(*) FROM abc_customers
UNION ALL SELECT 'abc_customers_summary', 'pareto', count(*) FROM abc_customers_summary
UNION ALL SELECT 'abc_products_summary', 'pareto', count(*) FROM abc_products_summary
UNION ALL SELECT 'pareto_thresholds', 'pareto', count(*) FROM pareto_thresholds
UNION ALL SELECT 'rfm_scores', 'rfm', count(*) FROM rfm_scores
UNION ALL SELECT 'rfm_segment_summary', 'rfm', count(*) FROM rfm_segment_summary
UNION ALL SELECT 'rfm_at_risk_top', 'rfm', count(*) FROM rfm_at_risk_top
UNION ALL SELECT 'rfm_matrix', 'rfm', count(*) FROM rfm_matrix
UNION ALL SELECT 'rfm_by_channel', 'rfm', count(*) FROM rfm_by_channel
UNION ALL SELECT 'cohort_counts', 'cohorts', count(*) FROM cohort_counts
UNION ALL SELECT 'cohort_retention_pct', 'cohorts', count(*) FROM cohort_retention_pct
UNION ALL SELECT 'customer_flow', 'cohorts', count(*) FROM customer_flow
UNION ALL SELECT 'cohort_value', 'cohorts', count(*) FROM cohort_value
UNION ALL SELECT 'alert_dormant', 'alerts', count(*) FROM alert_dormant
UNION ALL SELECT 'alert_volume_drop', 'alerts', count(*) FROM alert_volume_drop
UNION ALL SELECT 'alert_whitespace', 'alerts', count(*) FROM alert_whitespace
UNION ALL SELECT 'alert_sustained_decline', 'alerts', count(*) FROM alert_sustained_decline
UNION ALL SELECT 'alert_board', 'alerts', count(*) FROM alert_board
UNION ALL SELECT 'basket_pairs', 'baskets', count(*) FROM basket_pairs
UNION ALL SELECT 'category_affinity', 'baskets', count(*) FROM category_affinity
UNION ALL SELECT 'next_product', 'baskets', count(*) FROM next_product
