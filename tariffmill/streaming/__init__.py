"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Statistics arrive months late and out of order, so the jobs use no watermarks and never drop rows.
Small, aggregate-level state is kept in Spark's state store. Row-level state is kept in a Parquet
journal organized by month, and each micro-batch reads only the months it affects.

Each job processes all available files and returns its table. Calling it again with the same
``output_dir`` resumes from its checkpoint; passing ``interval`` keeps it running instead.
"""
