"""Jobs that plan requests to the statistics service and process its paginated responses."""

from pyspark.sql import DataFrame, SparkSession

from tariffmill.operators import catalog, chains
from tariffmill.operators.catalog import PRODUCT_CATEGORY
from tariffmill.sinks.logs import write_report_in_background, write_report
from tariffmill.sources import responses
from tariffmill.sources.inputs import Inputs
from tariffmill.stores.cursors import CursorIndex
from tariffmill.workspace import resolve_output_dir, stage


def request_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str = PRODUCT_CATEGORY,
    output_dir: str | None = None,
) -> DataFrame:
    """List every dataset, month and measure code that a fetcher must request for a category.

    Catalog rows with a missing id or an invalid year go to the ``unusable_catalog_rows`` report.
    """
    inputs = Inputs(spark, data_dir)
    invalid_df = catalog.find_invalid_entries(inputs.catalog())
    write_report(
        invalid_df, resolve_output_dir(spark, output_dir), "unusable_catalog_rows"
    )
    return catalog.build_requests(inputs.catalog(), inputs.month_codes(), category)


def response_rows(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse the CSV section of every response into long-format rows.

    Lines with unbalanced quotes go to the ``quarantined_lines`` report instead.
    """
    parsed_df = stage(
        responses.parse_lines(Inputs(spark, data_dir).responses_to_parse())
    )
    report_dir = resolve_output_dir(spark, output_dir)
    write_report(
        responses.filter_malformed_lines(parsed_df), report_dir, "quarantined_lines"
    )
    return responses.filter_valid_rows(parsed_df)


def response_chain(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Number each pull's pages in cursor order and flag the pages of the latest complete pulls.

    The ``broken_pulls`` report records the position at which each broken cursor chain stopped.
    """
    resolved_chains = chains.resolve_response_chains(
        Inputs(spark, data_dir).responses()
    )
    with write_report_in_background(
        resolved_chains.broken_pulls(),
        resolve_output_dir(spark, output_dir),
        "broken_pulls",
    ):
        pages_df = resolved_chains.marked_pages()
    return pages_df.select(
        "response_id", "next_position", "page_no", "pull_status", "is_current"
    )


def response_index(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Add newly ingested responses to the ``page_cursors/`` index and return the full index.

    Run this after each fetch so that trade jobs with the same ``output_dir`` can identify the
    current pages up front and skip parsing superseded ones.
    """
    return CursorIndex(
        Inputs(spark, data_dir), resolve_output_dir(spark, output_dir)
    ).update()


def pull_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each complete pull's row count with the total reported by the service."""
    return chains.reconcile_row_counts(Inputs(spark, data_dir).responses_to_parse())


def period_coverage(
    spark: SparkSession, data_dir: str, *, category: str = PRODUCT_CATEGORY
) -> DataFrame:
    """Report whether each dataset and month is in the catalog, is ingested, or needs fetching."""
    inputs = Inputs(spark, data_dir)
    listed_periods_df = catalog.get_listed_periods(inputs.catalog(), category)
    resolved_chains = chains.resolve_response_chains(inputs.responses())
    return chains.compute_period_coverage(
        listed_periods_df, resolved_chains, inputs.observations()
    )


def refetch_plan(
    spark: SparkSession, data_dir: str, *, category: str = PRODUCT_CATEGORY
) -> DataFrame:
    """List the requests that a fetcher should send next to backfill missing months."""
    inputs = Inputs(spark, data_dir)
    listed_periods_df = catalog.get_listed_periods(inputs.catalog(), category)
    resolved_chains = chains.resolve_response_chains(inputs.responses())
    coverage_df = chains.compute_period_coverage(
        listed_periods_df, resolved_chains, inputs.observations()
    )
    return chains.build_next_requests(
        coverage_df, resolved_chains, inputs.month_codes()
    )


def response_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the column layouts that the service has returned, to detect schema drift."""
    return responses.header_layouts(Inputs(spark, data_dir).responses())
