"""Steps that build, audit and write the HS master tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmill.functions import codes
from tariffmill.operators import audit, hierarchy
from tariffmill.operators.groups import running_sums
from tariffmill.operators.outline import attach_chapter_labels, apply_over_repaired
from tariffmill.plans.drafts import quality_report
from tariffmill.plans.masters import build_yearly_masters
from tariffmill.plans.outlines import ROW_KEY
from tariffmill.schemas import MASTER_COLUMNS
from tariffmill.sinks.logs import DEFAULT_LOG_PREFIX, audit_log_name, read_audit_logs
from tariffmill.sinks.published import TARIFF_SORT_COLUMNS, master_csv_table
from tariffmill.sources.inputs import Inputs
from tariffmill.workspace import resolve_output_dir

_DRAFT_KEY = ("draft_id", "edition_year")


def master_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve master columns for every product in the archived outlines."""
    inputs = Inputs(spark, data_dir)
    products = apply_over_repaired(inputs.outline_rows(), hierarchy.products)
    return attach_chapter_labels(products, inputs.chapters()).select(
        *ROW_KEY, *MASTER_COLUMNS
    )


def union_chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union each year's chapters into one master, including each chapter's source crawl ID."""
    masters = build_yearly_masters(Inputs(spark, data_dir))
    return masters.select(
        "edition_year", "crawl_id", *TARIFF_SORT_COLUMNS, *MASTER_COLUMNS
    )


def source_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign line numbers to each year's master in publication order: by chapter, then by row."""
    rows = union_chapters(spark, data_dir).select(
        "edition_year", *TARIFF_SORT_COLUMNS, "hs_code"
    )
    return running_sums(rows, ["edition_year"], TARIFF_SORT_COLUMNS, line_no=F.lit(1))


def master_sink(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the built masters to ``hs_masters/`` without an audit, and read them back."""
    table = master_csv_table(
        spark, f"{resolve_output_dir(spark, output_dir)}/hs_masters"
    )
    table.replace_sorted(union_chapters(spark, data_dir), TARIFF_SORT_COLUMNS)
    return table.read()


def chapter_from_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the two-digit chapter number from each draft row's chapter label."""
    chapter = codes.chapter_from_label(F.col("chapter_no")).alias("chapter")
    return (
        Inputs(spark, data_dir)
        .drafts()
        .select("draft_id", "row_no", "chapter_no", chapter)
    )


def is_valid_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each draft row's HS code passes the audit's nine-digit format check."""
    is_valid = codes.is_digit_code(F.col("hs_code")).alias("is_valid")
    return (
        Inputs(spark, data_dir)
        .drafts()
        .select("draft_id", "row_no", "hs_code", is_valid)
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every master column, per draft."""
    return _count_failures(spark, data_dir, audit.missing_checks())


def depth_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labels whose indent depth does not match their level, per draft."""
    return _count_failures(spark, data_dir, audit.depth_checks())


def code_format_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the HS codes that are not nine digits, per draft."""
    return _count_failures(spark, data_dir, audit.code_checks())


def hierarchy_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null hierarchy levels that have a non-null deeper level, per draft."""
    return _count_failures(spark, data_dir, audit.gap_checks())


def stack_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all checks into one report per year, aggregated across that year's drafts."""
    return audit.audit_masters(Inputs(spark, data_dir).drafts(), by=["edition_year"])


def run_stamp(
    spark: SparkSession, data_dir: str, *, log_prefix: str = DEFAULT_LOG_PREFIX
) -> DataFrame:
    """Build each draft's audit log name, using ``saved_at`` as the run timestamp."""
    drafts = Inputs(spark, data_dir).drafts().select(*_DRAFT_KEY, "saved_at").distinct()
    log_name = audit_log_name(F.col("saved_at"), log_prefix, F.col("edition_year"))
    return drafts.select("draft_id", log_name.alias("log"))


def quality_log_sink(
    spark: SparkSession, data_dir: str, *, log_dir: str | None = None
) -> DataFrame:
    """Write the audit log for every draft, and return the rows of all logs in ``log_dir``."""
    log_dir = resolve_output_dir(spark, log_dir)
    quality_report(spark, data_dir, log_dir=log_dir)
    log_rows = read_audit_logs(spark, log_dir, by="draft_id bigint")
    return log_rows.select("draft_id", "column_name", "check_name", "n")


def _count_failures(
    spark: SparkSession, data_dir: str, checks: list[audit.Check]
) -> DataFrame:
    counts = audit.run_audit(Inputs(spark, data_dir).drafts(), _DRAFT_KEY, checks)
    return counts.select(*_DRAFT_KEY, "column_name", "check_name", "n")
