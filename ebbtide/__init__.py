"""Customer churn analytics on Spark: from raw orders to labels, features, models and reports."""

__version__ = "0.1.0"
