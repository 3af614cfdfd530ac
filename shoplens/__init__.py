"""shoplens: retail analytics on Spark.

Cleans the raw tables of an online shop, derives line, order and customer
features, scores customers by recency, frequency and monetary value, estimates
lifetime value, clusters customers with MLlib and publishes sales, product,
geographic and operations reports, all as composable DataFrame functions.
"""

__version__ = "0.1.0"
