"""Models for clustering, churn classification, customer value, forecasting and product themes."""
