"""Sort order for each report, with the most important row first."""

from pyspark.sql import Column
from pyspark.sql.functions import asc, expr

# The sales team's action lists, as (sort columns, key columns). A leading minus means descending.
ACTION_LISTS = {
    "alert_board": ("priority", "alert_type entity_id"),
    "abc_customers": ("place", "cliente_id"),
    "alert_sustained_decline": ("change_pct", "producto_id"),
    "alert_dormant": ("-monthly_margin", "cliente_id"),
    "alert_volume_drop": ("-drop_amount", "cliente_id"),
    "alert_whitespace": ("-opportunity", "cliente_id categoria"),
    "low_margin_leaders": ("-potential_margin", "producto_id"),
    "next_product": ("-score", "cliente_id"),
    "basket_pairs": ("-lift -together", "producto_id_a producto_id_b"),
}

# Sort expressions for the other reports that override the default of sorting by all columns, left to right.
_RANKED_BY = {
    "above_group_mean": "-above_mean_pct",
    "alerts_summary": "-monthly_impact",
    "alerts_view": "-monthly_impact",
    "category_affinity": "-lift",
    "category_channel_pivot": "-total",
    "category_revenue": "-revenue",
    "category_share": "-revenue",
    "churn_risk_model": "-risk",
    "cross_sample": "place",
    "customer_360_top": "-margin_pct*revenue",
    "delisting_candidates": "revenue",
    "dq_duplicate_names": "-customers",
    "duplicate_keys": "-products",
    "duplicate_orders": "-amount",
    "frequent_bundles": "-orders",
    "rank_family": "place",
    "rfm_at_risk_top": "-margin",
    "rfm_by_channel": "-customers",
    "rfm_matrix": "-r",
    "rfm_scores": "-rfm_code -monetary",
    "rfm_segment_summary": "-margin",
    "sales_streaks": "-streak_days",
    "seller_call_list": "vendedor_id call_order",
    "seller_scoreboard": "revenue_place",
    "semantic_layer_publish": "-monthly_impact",
    "share_within_group": "localidad -revenue",
    "top_n_per_category": "categoria place",
    "top_products": "-revenue",
    "top_units_per_category": "categoria place",
}


def report_sort_order(
    report: str, columns: list[str], prefix: str = ""
) -> list[Column]:
    """Return the sort expressions for a report with these ``columns``, prepending ``prefix``. Nulls sort lowest."""
    sort_keys = " ".join(
        ACTION_LISTS.get(report) or [_RANKED_BY.get(report, ""), *columns]
    ).split()
    return [
        expr(prefix + key[1:]).desc() if key[0] == "-" else asc(prefix + key)
        for key in sort_keys
    ]
