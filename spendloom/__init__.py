"""Spend analytics on Spark: budgets, reports, anomalies and forecasts over many ledgers."""

__version__ = "0.1.0"
