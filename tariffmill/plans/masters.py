"""Jobs that build, publish and store product masters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmill.functions.codes import zero_pad_two_digits
from tariffmill.functions.urls import DEFAULT_SITE
from tariffmill.operators import master
from tariffmill.operators.audit import audit_masters
from tariffmill.operators.crawls import (
    FIRST_CHAPTER,
    LAST_CHAPTER,
    RESERVED_CHAPTER,
    infer_crawls,
    select_latest_pages,
    rejected_crawls,
    select_crawls,
    filter_by_edition_urls,
)
from tariffmill.sinks.logs import (
    DEFAULT_LOG_PREFIX,
    write_report_in_background,
    write_audit_logs,
)
from tariffmill.sinks.published import (
    TARIFF_SORT_COLUMNS,
    crawl_master_csv_table,
    master_csv_table,
)
from tariffmill.sources.inputs import Inputs
from tariffmill.workspace import resolve_output_dir, stage


def build_yearly_masters(
    inputs: Inputs,
    site: str = DEFAULT_SITE,
    year: int | None = None,
    month: int | None = None,
    first_chapter: int | None = None,
    last_chapter: int | None = None,
) -> DataFrame:
    """Build the master for each year, or only ``year``, from each chapter's latest usable page.

    If ``month`` is given, only pages from that month's edition are used, even if others are newer.
    """
    crawls_df = select_crawls(
        _load_crawls(inputs, year, month), year, None, first_chapter, last_chapter
    )
    if month is not None:
        crawls_df = filter_by_edition_urls(crawls_df, month)
    pages_df = (
        inputs.pages() if year is None and month is None else inputs.pages_of(crawls_df)
    )
    return master.merge_yearly_masters(
        crawls_df,
        select_latest_pages(crawls_df, pages_df, site),
        pages_df,
        inputs.chapters(),
    )


def audit_and_publish(masters_df: DataFrame, folder: str, log_prefix: str) -> DataFrame:
    """Audit each year's master and log the findings, then publish regardless of the result."""
    findings_df = stage(audit_masters(masters_df, by=["edition_year"]))
    write_audit_logs(findings_df, f"{folder}/audit_logs", log_prefix)
    csv_table = master_csv_table(masters_df.sparkSession, f"{folder}/hs_masters")
    csv_table.replace_sorted(masters_df, TARIFF_SORT_COLUMNS)
    return findings_df


def hs_master(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int | None = None,
    month: int | None = None,
    first_chapter: int | None = None,
    last_chapter: int | None = None,
    crawl_id: int | None = None,
    recover: bool = False,
    site: str = DEFAULT_SITE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the product master of each crawl from its pages: one row per product, six levels.

    All crawls are processed unless an edition or a crawl is given, optionally limited to a chapter
    range. If both ``year`` and ``month`` are given, the ``crawls`` table is not required.
    ``recover`` repairs pages with a non-standard layout.

    Each master is written to ``crawl_masters/`` in tariff schedule order and overwrites its crawl's
    entire partition, even if a chapter range leaves fewer rows or none. Invalid crawls and missing
    pages do not fail the job; they go to the ``rejected_crawls`` and ``missing_pages`` reports.
    """
    inputs = Inputs(spark, data_dir)
    all_crawls_df = _load_crawls(inputs, year, month)
    crawls_df = select_crawls(
        all_crawls_df, year, month, first_chapter, last_chapter, crawl_id
    )
    use_all_crawls = year is None and month is None and crawl_id is None
    pages_df = inputs.pages() if use_all_crawls else inputs.pages_of(crawls_df)
    output_root = resolve_output_dir(spark, output_dir)
    latest_pages_df = stage(select_latest_pages(crawls_df, pages_df, site))
    missing_pages_df = latest_pages_df.filter(F.col("page_id").isNull()).drop("page_id")
    with (
        write_report_in_background(
            rejected_crawls(crawls_df), output_root, "rejected_crawls"
        ),
        write_report_in_background(missing_pages_df, output_root, "missing_pages"),
    ):
        masters_df = master.crawl_masters(
            latest_pages_df, pages_df, inputs.chapters(), recover
        )
    csv_table = crawl_master_csv_table(spark, f"{output_root}/crawl_masters")
    if csv_table.exists():
        csv_table.clear(
            crawls_df.join(
                masters_df.select("crawl_id").distinct(), "crawl_id", "left_anti"
            )
        )
    csv_table.replace_sorted(masters_df, TARIFF_SORT_COLUMNS)
    return masters_df


def master_release(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int | None = None,
    month: int | None = None,
    first_chapter: int | None = None,
    last_chapter: int | None = None,
    site: str = DEFAULT_SITE,
    log_prefix: str = DEFAULT_LOG_PREFIX,
    output_dir: str | None = None,
) -> DataFrame:
    """Build, audit and publish one master per year from the latest pages; return the findings.

    All crawled years are built unless ``year`` is given; ``month`` selects the edition, optionally
    limited to a chapter range. Only years that produce rows are overwritten in ``hs_masters/``,
    and each run adds its own logs to ``audit_logs/``.
    """
    inputs = Inputs(spark, data_dir)
    masters_df = build_yearly_masters(
        inputs, site, year, month, first_chapter, last_chapter
    )
    return audit_and_publish(
        masters_df, resolve_output_dir(spark, output_dir), log_prefix
    )


def edition_release(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = 2022,
    month: int = 1,
    first_chapter: int = FIRST_CHAPTER,
    last_chapter: int = LAST_CHAPTER,
    site: str = DEFAULT_SITE,
    log_prefix: str = DEFAULT_LOG_PREFIX,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and audit one edition, publish it as its year's master, and read it back.

    The year's entire partition in ``hs_masters/`` is overwritten regardless of the audit findings,
    even if the result is empty. Chapters with no rows go to the ``empty_chapters`` report.
    """
    inputs = Inputs(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    master_df = build_yearly_masters(
        inputs, site, year, month, first_chapter, last_chapter
    )
    chapter_range_df = spark.range(
        max(first_chapter, FIRST_CHAPTER), min(last_chapter, LAST_CHAPTER) + 1
    )
    expected_chapters_df = chapter_range_df.filter(
        F.col("id") != RESERVED_CHAPTER
    ).select(zero_pad_two_digits(F.col("id")))
    csv_table = master_csv_table(spark, f"{output_root}/hs_masters")
    with write_report_in_background(
        expected_chapters_df.toDF("chapter").join(master_df, "chapter", "anti"),
        output_root,
        "empty_chapters",
    ):
        findings_df = audit_masters(master_df).withColumn("edition_year", F.lit(year))
        write_audit_logs(findings_df, f"{output_root}/audit_logs", log_prefix)
        csv_table.replace_sorted(master_df, TARIFF_SORT_COLUMNS, covering=[(year,)])
    return csv_table.read([(year,)])


def master_drift(
    spark: SparkSession, data_dir: str, *, site: str = DEFAULT_SITE
) -> DataFrame:
    """List the codes that a release would add, remove or change in the stored masters."""
    inputs = Inputs(spark, data_dir)
    return master.detect_drift(build_yearly_masters(inputs, site), inputs.masters())


def master_store(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the stored masters to ``hs_masters/`` as yearly CSV files and read them back.

    All years are exported unless ``year`` is given. After a full export, the latest year, which is
    still being edited, is written again separately, overwriting only its own partition.
    """
    masters_df = Inputs(spark, data_dir).masters(year)
    csv_table = master_csv_table(
        spark, f"{resolve_output_dir(spark, output_dir)}/hs_masters"
    )
    csv_table.replace(masters_df)
    if year is not None:
        return csv_table.read([(year,)])
    latest_year = masters_df.agg(F.max("edition_year")).scalar()
    csv_table.replace(masters_df.filter(F.col("edition_year") == latest_year))
    return csv_table.read()


def _load_crawls(inputs: Inputs, year: int | None, month: int | None) -> DataFrame:
    """Read the ``crawls`` table or, if it is missing, assign all pages to the given edition."""
    should_infer = year is not None and month is not None and not inputs.has("crawls")
    return (
        infer_crawls(inputs.pages(), year, month) if should_infer else inputs.crawls()
    )
