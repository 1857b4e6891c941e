"""Purchase prediction, collaborative filtering and graph ranking on Apache Spark.

``functions`` provides column expressions, ``sources`` reads and writes tables, ``operators`` provides
DataFrame transformations, and ``plans`` and ``streaming`` combine them into runnable jobs.
"""

__version__ = "0.1.0"
