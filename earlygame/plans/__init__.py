"""End-to-end jobs. Each takes a SparkSession and a log directory and returns a DataFrame.

Jobs that write tables also take `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. The `*_sql` modules contain equivalent DuckDB queries, used as reference
implementations in the tests.
"""
