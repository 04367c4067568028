"""Spark session configuration, scoped tuning overrides and background actions."""

import math
import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings are optional. Only the time zone affects output, through audit log timestamps.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Duplicate rows compress very well, so a skewed partition can look small.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The data is highly compressed, so even a few megabytes justify several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Let a job's many short queries share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# The statistics data is about 30x larger in memory than in Parquet, so with Spark's default
# partition sizes, sorts and aggregations would spill almost everything.
TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.files.openCostInBytes": 512 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}
PARTITION_ROWS = 250_000

# A task writing to more table partitions than this falls back to sorting its remaining rows.
MAX_OPEN_FILES = 4

_PARTITIONS = "spark.sql.shuffle.partitions"
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("tariffmill").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def cap_size_setting(spark: SparkSession, setting: str, n_bytes: int) -> None:
    """Cap a byte-size setting, such as ``64m``, at ``n_bytes``. Smaller values are unchanged."""
    size = spark.conf.get(setting).strip().lower()
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size).groups()
    if int(number) << 10 * " kmgtp".index(unit or " ") > n_bytes:
        spark.conf.set(setting, n_bytes)


@contextmanager
def bounded_tasks(
    spark: SparkSession, *tables: DataFrame, n_rows: int = 0
) -> Iterator[None]:
    """Bound task size within the block by scaling the partition count with ``tables``.

    The tables are counted, so they should be plain scans; pass ``n_rows`` for those of known size.
    Settings that already give smaller tasks are kept, and all settings are restored on exit.
    """
    n_partitions = math.ceil(
        (n_rows + sum(table.count() for table in tables)) / PARTITION_ROWS
    )
    original_conf = {
        setting: spark.conf.get(setting, None) for setting in (*TASK_BYTES, _PARTITIONS)
    }
    try:
        for setting, n_bytes in TASK_BYTES.items():
            cap_size_setting(spark, setting, n_bytes)
        spark.conf.set(_PARTITIONS, max(n_partitions, int(spark.conf.get(_PARTITIONS))))
        yield
    finally:
        for setting, value in original_conf.items():
            if value is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, value)


@contextmanager
def unsorted_writes(spark: SparkSession, n_partitions: int = 0) -> Iterator[None]:
    """Enable concurrent writers in the block, so tasks writing few partitions skip the sort.

    Pass ``n_partitions`` to let each task keep a file open for that many partitions.
    """
    original_limit = spark.conf.get(_OPEN_FILES)
    # Spark falls back to sorting when the limit is reached, not when it is exceeded.
    spark.conf.set(
        _OPEN_FILES, max(MAX_OPEN_FILES, n_partitions + 1, int(original_limit))
    )
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES, original_limit)


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], None]) -> Iterator[None]:
    """Run a Spark action in a background thread, so a side output does not leave executors idle.

    On exit, wait for the action to finish and raise if it failed.
    """
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            copy_context().run, inheritable_thread_target(spark)(action)
        )
        yield
        future.result()
