"""Customer analytics for online shops, built on PySpark.

Each layer depends only on those listed above it:

- ``functions``: column expressions for parsing, money, dates and scoring.
- ``sources``: raw feeds, CSV files, stored tables and scratch space.
- ``operators``: skew-tolerant joins, quantiles, ranking, and set and graph operations.
- ``plans``: analytics implemented as DataFrame transformations.
- ``models``: clustering, prediction, forecasting and offers.
- ``jobs`` and ``streaming``: batch and streaming jobs that read from and write to storage.
- ``queries``: named queries, each taking a SparkSession and a data directory.
"""
