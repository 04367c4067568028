"""Steps that transform paginated statistics API responses into trade facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmill.functions import measures
from tariffmill.functions.codes import has_product_length
from tariffmill.functions.periods import time_code
from tariffmill.functions.text import blank_to_null
from tariffmill.operators import catalog, chains, facts, pairing
from tariffmill.operators.catalog import PRODUCT_CATEGORY
from tariffmill.plans.facts import overwrite_monthly_facts
from tariffmill.schemas import DATASET_PERIOD_KEY, MASTER_COLUMNS, PULL_KEY
from tariffmill.sinks.logs import write_report
from tariffmill.sinks.published import fact_csv_table
from tariffmill.sources import responses
from tariffmill.sources.inputs import Inputs
from tariffmill.stores.cursors import CursorIndex
from tariffmill.workspace import resolve_output_dir


def catalog_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str = PRODUCT_CATEGORY,
    year: int | None = None,
) -> DataFrame:
    """Return the catalog datasets in a category, optionally filtered by year."""
    datasets = catalog.get_listed_datasets(Inputs(spark, data_dir).catalog(), category)
    return datasets if year is None else datasets.filter(F.col("period_year") == year)


def period_grid(
    spark: SparkSession, data_dir: str, *, category: str = PRODUCT_CATEGORY
) -> DataFrame:
    """Return every dataset and month combination covered by a backfill of a category."""
    return catalog.get_listed_periods(Inputs(spark, data_dir).catalog(), category)


def period_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time code and measure codes used to filter each response's rows."""
    inputs = Inputs(spark, data_dir)
    joined = inputs.responses().join(
        catalog.measure_codes(inputs.month_codes()), "period_month"
    )
    expected_time_code = time_code(F.col("period_year"))
    return joined.select(
        "response_id", expected_time_code.alias("time_code"), "cat02_code"
    )


def response_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each response's next-page cursor, which is 1 for the last page."""
    cursors = chains.with_cursors(Inputs(spark, data_dir).responses())
    return cursors.select("response_id", "start_position", "next_position")


def skip_empty_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses that contain data, excluding errors and empty results."""
    non_empty = (
        Inputs(spark, data_dir).responses().filter(responses.has_data(F.col("body")))
    )
    return non_empty.select("response_id", *PULL_KEY, "start_position")


def union_response_pages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Union the rows of all current response pages into the observations used to build facts.

    Pulls with a broken pagination chain are excluded and written to the ``broken_pulls`` report.
    """
    folder = resolve_output_dir(spark, output_dir)
    read_result = CursorIndex(Inputs(spark, data_dir), folder).read()
    write_report(read_result.followed.broken_pulls(), folder, "broken_pulls")
    return read_result.rows


def period_filter(
    spark: SparkSession, data_dir: str, *, category: str = PRODUCT_CATEGORY
) -> DataFrame:
    """Filter to observations of catalog datasets whose time and measure codes match the period."""
    inputs = Inputs(spark, data_dir)
    observations = inputs.observations()
    filtered = catalog.filter_requested(
        observations, inputs.catalog(), inputs.month_codes(), category
    )
    return filtered.select("obs_id", *DATASET_PERIOD_KEY, "cat02_code", "time_code")


def code_length_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to observations with a nine-character HS code, which excludes subtotals."""
    products = (
        Inputs(spark, data_dir)
        .observations()
        .filter(has_product_length(F.col("hs_code")))
    )
    return products.select("obs_id", "hs_code")


def country_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the destination name from each observation's country label."""
    name = measures.extract_country_name(F.col("country"))
    return (
        Inputs(spark, data_dir)
        .observations()
        .select("obs_id", "country", name.alias("name"))
    )


def measure_label_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the month and measure from each observation's measure label."""
    rows = pairing.split_labels(Inputs(spark, data_dir).observations())
    return rows.select("obs_id", "measure_label", "month", "measure")


def measure_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both sides of the measure join: amounts and secondary quantities."""
    amounts, quantities = pairing.split_measures(Inputs(spark, data_dir).observations())
    return amounts.unionByName(quantities, allowMissingColumns=True)


def pair_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all amounts to their secondary quantities, before any filtering or enrichment."""
    observations = Inputs(spark, data_dir).observations()
    pairs = pairing.pair_measures(observations, pairing.find_skewed_cells(observations))
    return pairs.drop(pairing.SHARD_COLUMN)


def master_scan(
    spark: SparkSession, data_dir: str, *, year: int | None = None
) -> DataFrame:
    """Load the masters for one or all years, converting ``''`` to null as the fact build does."""
    columns = (blank_to_null(F.col(column)).alias(column) for column in MASTER_COLUMNS)
    return Inputs(spark, data_dir).masters(year).select("edition_year", *columns)


def enrich_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each observation with the hierarchy labels and unit from its year's master."""
    inputs = Inputs(spark, data_dir)
    enriched = facts.add_hierarchy(inputs.observations(), inputs.masters())
    return enriched.select("obs_id", *facts.PRODUCT_KEY, *facts.MASTER_LABELS)


def enrich_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each observation with its region from the country lookup table."""
    inputs = Inputs(spark, data_dir)
    enriched = facts.add_region(
        pairing.split_labels(inputs.observations()), inputs.countries()
    )
    return enriched.select("obs_id", "country", "region")


def trade_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty published columns for all facts, without writing them."""
    inputs = Inputs(spark, data_dir)
    rows = facts.build_facts(inputs.observations(), facts.Lookups.read(inputs))
    return rows.drop(*DATASET_PERIOD_KEY)


def trade_sink(
    spark: SparkSession,
    data_dir: str,
    *,
    compression: str = "gzip",
    output_dir: str | None = None,
) -> DataFrame:
    """Write the facts built from ingested observations to ``monthly_facts/``, and read them back.

    Product labels are repeated on every row, so the CSV files are gzipped unless ``compression`` is
    ``none``.
    """
    folder = f"{resolve_output_dir(spark, output_dir)}/monthly_facts"
    table = fact_csv_table(spark, folder, compression=compression)
    return overwrite_monthly_facts(Inputs(spark, data_dir), table)
