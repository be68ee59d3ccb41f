"""Ready-to-run jobs. Each takes ``(spark, data_dir)`` and returns its report as a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Jobs never modify their inputs: output is written
to the lake configured by ``spark.quayside.lake`` or, if unset, to a new lake in the session's checkpoint directory.
The ``*_sql`` modules contain equivalent DuckDB queries, which the tests use as reference implementations.
"""
