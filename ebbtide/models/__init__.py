"""Churn model training, tuning, scoring and evaluation."""
