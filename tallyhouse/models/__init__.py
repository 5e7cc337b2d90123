"""Models for prices and discounts, churn risk, customer clustering, recommendations and demand forecasting.

Predictive models train only on historical data and are evaluated on the most recent period. Each writes its holdout
metrics, alongside a simple baseline, to the ``<name>_quality`` table under its ``target``.
"""
