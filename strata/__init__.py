"""Layered (raw, curated, business) batch and streaming analytics on Spark.

The package loads bank customer records and coffee order lines into typed raw
tables, derives curated tables (churn flags, decoded product codes, imputed
prices, line sales) and publishes business views (daily sales, churn risk).
Every step is a DataFrame transformation that Catalyst plans and executes on
the cluster; only workbook decoding runs Python inside Spark tasks.
"""

__version__ = "0.1.0"
