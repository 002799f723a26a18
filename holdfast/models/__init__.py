"""Churn models: fitting, tuning, saving, scoring and explaining."""
