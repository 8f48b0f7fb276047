"""Batch jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

Jobs that write tables also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a ``<module>_sql`` counterpart with the DuckDB reference
queries that the tests compare its results against.
"""
