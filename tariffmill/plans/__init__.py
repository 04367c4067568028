"""Batch jobs, each called as ``job(spark, data_dir, **options)`` and returning a DataFrame.

Jobs that write output accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` module next to each job module computes the same results
in DuckDB SQL, as a reference implementation for the tests.
"""
