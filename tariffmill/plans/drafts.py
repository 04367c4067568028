"""Jobs that audit, review and merge drafts (edited masters)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmill.operators import audit, drafts, labels
from tariffmill.operators.mending import REPAIRABLE_COLUMNS, repair_drafts
from tariffmill.schemas import INPUT_SCHEMAS, MASTER_COLUMNS
from tariffmill.session import unsorted_writes
from tariffmill.sinks.logs import (
    DEFAULT_LOG_PREFIX,
    write_report_in_background,
    write_audit_logs,
    write_report,
)
from tariffmill.sinks.tables import Table, UnshuffledTable
from tariffmill.sources.inputs import Inputs
from tariffmill.stores.masters import MasterStore
from tariffmill.workspace import resolve_output_dir, stage

# Above this many years, drafts are repartitioned by year so that no task opens too many files.
MAX_UNSHUFFLED_YEARS = 32


def quality_report(
    spark: SparkSession,
    data_dir: str,
    *,
    log_dir: str | None = None,
    log_prefix: str = DEFAULT_LOG_PREFIX,
) -> DataFrame:
    """Count each draft's nulls, wrong indents, malformed codes and gaps (23 checks in total).

    Each draft's report is written to ``log_dir`` as a CSV log named by run time, prefix and year.
    """
    return _log_audit(
        Inputs(spark, data_dir).drafts(), resolve_output_dir(spark, log_dir), log_prefix
    )


def master_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    log_prefix: str = DEFAULT_LOG_PREFIX,
    output_dir: str | None = None,
) -> DataFrame:
    """Repair malformed codes, wrong indents and gaps in drafts, listing the ``repaired`` columns.

    Drafts are saved under ``repaired_drafts/`` even if violations remain. Before and after audits
    go to ``audit_logs/``, and the ``repairs`` report records each changed cell's original value.
    """
    raw_drafts = Inputs(spark, data_dir).drafts()
    output_path = resolve_output_dir(spark, output_dir)
    repaired_drafts = stage(repair_drafts(raw_drafts))
    with write_report_in_background(
        repaired_drafts.select("draft_id", "row_no", F.inline("repairs")),
        output_path,
        "repairs",
    ):
        _log_audit(raw_drafts, f"{output_path}/audit_logs", f"{log_prefix}_before")
        findings = _log_audit(
            repaired_drafts, f"{output_path}/audit_logs", f"{log_prefix}_after"
        )
        keys = findings.select("edition_year", "draft_id").distinct()
        _save_drafts(repaired_drafts, keys, f"{output_path}/repaired_drafts")
    repaired_columns = F.col("repairs")["column_name"].alias("repaired")
    return repaired_drafts.select(
        "draft_id", "row_no", *REPAIRABLE_COLUMNS, repaired_columns
    )


def master_violations(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """List each draft cell that violates a rule, for editors to review.

    The findings are also written to the ``violations`` report, split by draft.
    """
    findings = stage(audit.violations(Inputs(spark, data_dir).drafts()))
    write_report(
        findings, resolve_output_dir(spark, output_dir), "violations", by=["draft_id"]
    )
    return findings


def draft_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each draft's additions, changes and omissions relative to its year's stored master."""
    inputs = Inputs(spark, data_dir)
    return drafts.review_drafts(inputs.drafts(), inputs.masters())


def master_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the drafts into the masters in ``master_store/``, keeping each code's latest edit.

    New and changed yearly masters are loaded first. Draft rows with a malformed code go to the
    ``quarantined_draft_rows`` report. ``draft_id`` is null in rows that no draft has replaced.
    """
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    store = MasterStore(spark, f"{output_path}/master_store")
    with write_report_in_background(
        drafts.find_malformed_rows(inputs.drafts()),
        output_path,
        "quarantined_draft_rows",
    ):
        store.load(inputs.masters())
        store.merge(inputs.drafts())
    return store.read().select("edition_year", *MASTER_COLUMNS, "draft_id")


def hierarchy_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each flat draft into the nodes of its label tree, for browsing and drill-down."""
    return drafts.build_tree_nodes(Inputs(spark, data_dir).drafts())


def similar_labels(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Find all pairs of near-duplicate labels in the drafts, which are likely typos."""
    return labels.near_duplicates(Inputs(spark, data_dir).drafts(), threshold)


def _log_audit(rows: DataFrame, log_dir: str, prefix: str) -> DataFrame:
    findings = stage(
        audit.audit_masters(rows, ["draft_id", "edition_year"]).drop("n_rows")
    )
    write_audit_logs(findings, log_dir, prefix, by=["draft_id"])
    return findings


def _save_drafts(rows: DataFrame, keys: DataFrame, path: str) -> None:
    """Write drafts partitioned by year, replacing any stored drafts that match ``keys``."""
    spark = rows.sparkSession
    table_args = (spark, path, INPUT_SCHEMAS["master_drafts"], ("edition_year",))
    n_years = keys.select("edition_year").distinct().count()
    if n_years <= MAX_UNSHUFFLED_YEARS:
        with unsorted_writes(spark, n_years):
            UnshuffledTable(*table_args, n_open=n_years).replace_keys(keys, rows)
    else:
        with unsorted_writes(spark):
            Table(*table_args).replace_keys(keys, rows)
