"""Predefined jobs that run on a directory of tables.

Each function in a module's ``__all__`` takes ``(spark, data_dir)`` and returns a DataFrame.
``data_dir`` contains the Parquet tables listed in ``namepulse.schemas.TABLE_SCHEMAS``. Each job
writes its output to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules provide
equivalent DuckDB queries to validate the results independently.
"""
