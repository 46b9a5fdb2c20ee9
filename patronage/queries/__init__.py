"""The library's named queries, each exposed as a function of ``(spark, data_dir)``.

``data_dir`` contains the raw feeds and, where needed, ``report_filters.parquet`` and
``csv_exports.parquet``. Queries that write tables also accept an ``output_dir``, which defaults to
a new directory under ``spark.checkpoint.dir``. Monetary values are returned as doubles.
"""
