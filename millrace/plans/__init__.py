"""Named reports over a data folder holding ``<table>.parquet`` line tables.

Each report is a function ``(spark, root) -> DataFrame``; the ``run_*``
functions are the batch jobs that also write their outputs. Some reports
carry a DuckDB statement over the same tables (module constants ending in
``_SQL``) that states the expected rows independently of Spark.
"""
