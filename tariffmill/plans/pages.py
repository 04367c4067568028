"""Jobs that process crawls and their raw tariff pages."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmill.functions.urls import DEFAULT_SITE
from tariffmill.operators import crawls, layout
from tariffmill.operators.outline import attach_chapter_labels, read_outlines
from tariffmill.schemas import CHAPTER_LABELS, OUTLINE_CELLS
from tariffmill.sinks.logs import write_report
from tariffmill.sources.inputs import Inputs, repartition_if_needed
from tariffmill.sources.pages import explode_table_rows
from tariffmill.workspace import resolve_output_dir


def edition_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    site: str = DEFAULT_SITE,
    output_dir: str | None = None
) -> DataFrame:
    """List each chapter URL requested by a crawl, with its latest successful fetch.

    Crawls with an invalid edition are written to the ``rejected_crawls`` report.
    """
    inputs = Inputs(spark, data_dir)
    rejected_df = crawls.rejected_crawls(inputs.crawls())
    write_report(rejected_df, resolve_output_dir(spark, output_dir), "rejected_crawls")
    return crawls.select_latest_pages(inputs.crawls(), inputs.pages(), site)


def crawl_coverage(
    spark: SparkSession, data_dir: str, *, site: str = DEFAULT_SITE
) -> DataFrame:
    """Report each crawl's missing chapters and its counts of failed and unexpected fetches."""
    inputs = Inputs(spark, data_dir)
    return crawls.compute_crawl_coverage(inputs.crawls(), inputs.pages(), site)


def page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign version numbers to each URL's content so that rebuilds can skip unchanged pages."""
    return crawls.build_page_versions(Inputs(spark, data_dir).pages())


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each page as cp932 and return the cell text of every table row."""
    return explode_table_rows(
        Inputs(spark, data_dir).pages_to_parse().select("page_id", "content")
    )


def page_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each page's body into outline rows, labelled with their section and chapter."""
    inputs = Inputs(spark, data_dir)
    outline_df = attach_chapter_labels(
        read_outlines(inputs.pages_to_parse()), inputs.chapters()
    )
    return outline_df.select(
        "page_id", "row_no", "chapter", *OUTLINE_CELLS, *CHAPTER_LABELS
    )


def page_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count short rows, garbled rows and malformed codes per page before they reach a master."""
    return layout.check_layout(Inputs(spark, data_dir).pages_to_parse())


def drifted_page_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw outline rows of every page, regardless of layout or encoding.

    ``source`` is the page's input table: ``tariff_pages`` or the optional ``drifted_pages``.
    """
    outline_df = _read_all_pages(Inputs(spark, data_dir), layout.find_outlines)
    return outline_df.select("source", "page_id", "row_no", *OUTLINE_CELLS)


def mended_outlines(
    spark: SparkSession, data_dir: str, *, include_sound_pages: bool = False
) -> DataFrame:
    """Repair the outlines of pages with layout drift and list each row's defects.

    ``hs_master`` builds from these rows when recovery is enabled. The ``source`` column is the
    same as in :func:`drifted_page_recovery`. Set ``include_sound_pages`` to also return pages
    without drift.
    """
    outline_df = _read_all_pages(Inputs(spark, data_dir), layout.recover_outlines)
    return (outline_df if include_sound_pages else outline_df.filter("drifted")).drop(
        "drifted"
    )


def _read_all_pages(
    inputs: Inputs, parse_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    def parse_source(pages_df: DataFrame, source: str) -> DataFrame:
        return parse_fn(repartition_if_needed(pages_df, "page_id")).withColumn(
            "source", F.lit(source)
        )

    outline_df = parse_source(inputs.pages(), "tariff_pages")
    if inputs.has("drifted_pages"):
        drifted_df = parse_source(inputs.drifted_pages(), "drifted_pages")
        outline_df = outline_df.unionByName(drifted_df, allowMissingColumns=True)
    return outline_df
