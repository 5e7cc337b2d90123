SELECT overview.*, states.* EXCLUDE (order_count), zones.* EXCLUDE (customer_count), prices.*, orphans.*
FROM dq_overview overview
POSITIONAL JOIN dq_status_mix states
POSITIONAL JOIN dq_missing_attribute zones
POSITIONAL JOIN dq_zero_price prices
POSITIONAL JOIN orphan_counts orphans
