"""Jobs and reports, organized into one package per domain.

Jobs take DataFrames, folders and tables. Functions with a ``(spark, data_dir)`` signature run a job on
the Parquet datasets in a folder, write any output to scratch space, and return the result.
Each package's ``expected_sql`` module defines the expected results in DuckDB SQL for the tests.
"""
