"""Customer analytics on Spark for an online marketplace.

From the order, customer, item, payment and review tables this package builds
per-person recency, frequency, monetary and satisfaction (RFMS) features,
audits and reconciles the raw tables, segments customers by density
clustering, and scores, profiles and monitors those segments over time.
Every operation is a function from DataFrames to DataFrames.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
