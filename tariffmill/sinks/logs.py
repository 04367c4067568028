"""Append-only audit logs and reports. Each run adds new files and never modifies earlier ones."""

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmill.functions.periods import format_run_stamp
from tariffmill.schemas import CSV_HEADERS
from tariffmill.session import meanwhile
from tariffmill.sinks.published import CSV_DIALECT

log = logging.getLogger(__name__)

DEFAULT_LOG_PREFIX = "hs_check_log"

_BYTE_ORDER_MARK = "\ufeff"


def audit_log_name(run_time: Column, prefix: str, year: Column) -> Column:
    """Build an audit log name, such as ``2026-03-01_09-30-00_hs_check_log_2022``."""
    return F.concat_ws(
        "_", format_run_stamp(run_time), F.lit(prefix), year.cast("string")
    )


def write_audit_logs(
    audit: DataFrame,
    log_dir: str,
    prefix: str = DEFAULT_LOG_PREFIX,
    by: Sequence[str] = (),
    run_time: datetime | None = None,
) -> None:
    """Write each master's audit, in check order, to ``<log_dir>/log=<time>_<prefix>_<year>/``.

    ``by`` lists extra partition columns that distinguish masters of the same year.
    The files start with a byte-order mark, so that spreadsheets recognise UTF-8.
    """
    name = audit_log_name(
        F.lit(run_time or datetime.now(UTC)), prefix, F.col("edition_year")
    )
    partition_columns = ("log", *by)
    log_rows = (
        audit.withColumn("log", name)
        .repartition(
            audit.sparkSession.sparkContext.defaultParallelism, *partition_columns
        )
        .sortWithinPartitions(*partition_columns, "check_no")
        .select(
            *partition_columns,
            F.col("column_name").alias(_BYTE_ORDER_MARK + CSV_HEADERS["column_name"]),
            F.col("check_name").alias(CSV_HEADERS["check_name"]),
            F.col("n").alias(CSV_HEADERS["n"]),
        )
    )
    log_rows.write.mode("append").partitionBy(*partition_columns).options(
        **CSV_DIALECT
    ).csv(log_dir)
    log.info("Wrote audit logs to %s", log_dir)


def read_audit_logs(
    spark: SparkSession, log_dir: str, by: str | None = None
) -> DataFrame:
    """Read all audit logs with their ``log`` name. ``by`` is DDL for extra partition columns."""
    schema = "column_name string, check_name string, n bigint, log string"
    reader = spark.read.schema(f"{schema}, {by}" if by else schema)
    return reader.options(**CSV_DIALECT).csv(log_dir)


def write_report(
    findings: DataFrame, output_dir: str, name: str, by: Sequence[str] = ()
) -> None:
    """Write findings as CSV to ``<output_dir>/reports/<name>/run=<UTC time>/``.

    ``by`` lists the partition columns. An empty unpartitioned report is a header-only file.
    """
    folder = f"{output_dir}/reports/{name}/run={datetime.now(UTC):%Y-%m-%d_%H-%M-%S-%f}"
    if by:
        # Range partitioning keeps a small partition in one file and splits a large one across tasks.
        n_tasks = findings.sparkSession.sparkContext.defaultParallelism
        sort_columns = (*by, *findings.drop(*by).columns)
        findings = findings.repartitionByRange(
            n_tasks, *sort_columns
        ).sortWithinPartitions(*sort_columns)
    else:
        findings = findings.hint("rebalance")
    findings.write.partitionBy(list(by)).options(**CSV_DIALECT).csv(folder)
    log.info("Wrote report %s", folder)


def write_report_in_background(
    findings: DataFrame, output_dir: str, name: str
) -> AbstractContextManager[None]:
    """Run :func:`write_report` concurrently with the body of a ``with`` block."""
    return meanwhile(
        findings.sparkSession, lambda: write_report(findings, output_dir, name)
    )
