"""Jobs that track product codes across yearly editions."""

from pyspark.sql import DataFrame, SparkSession

from tariffmill.analytics.amounts import extract_export_amounts
from tariffmill.analytics.concordance import (
    compute_restated_growth,
    compute_successor_weights,
    aggregate_yearly_trade,
)
from tariffmill.analytics.totals import aggregate_by_family
from tariffmill.operators import editions
from tariffmill.operators.editions import MIN_LINK_SIMILARITY
from tariffmill.sinks.tables import Table
from tariffmill.sources.inputs import Inputs
from tariffmill.workspace import resolve_output_dir


def master_edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the codes added, removed, or changed in label or unit in each edition."""
    return editions.diff_editions(Inputs(spark, data_dir).masters())


def code_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each code's descriptions and their validity ranges to ``product_dimension/``."""
    ranges_df = editions.build_validity_ranges(Inputs(spark, data_dir).masters())
    dimension_table = Table(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/product_dimension",
        ranges_df.schema,
    )
    dimension_table.replace(ranges_df)
    return dimension_table.read()


def code_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate successors of each retired code by label similarity."""
    return editions.find_successors(Inputs(spark, data_dir).masters())


def code_families(
    spark: SparkSession, data_dir: str, *, min_similarity: float = MIN_LINK_SIMILARITY
) -> DataFrame:
    """Group codes linked by splits, merges and renumberings across all editions into families."""
    families_df = editions.build_code_families(
        Inputs(spark, data_dir).masters(), min_similarity
    )
    return editions.with_family_sizes(families_df)


def family_series(
    spark: SparkSession, data_dir: str, *, min_similarity: float = MIN_LINK_SIMILARITY
) -> DataFrame:
    """Sum yearly exports by code family and destination, so time series survive renumbering."""
    inputs = Inputs(spark, data_dir)
    families_df = editions.build_code_families(inputs.masters(), min_similarity)
    return aggregate_by_family(
        extract_export_amounts(inputs.observations()), families_df
    )


def concordance_weights(
    spark: SparkSession, data_dir: str, *, min_similarity: float = MIN_LINK_SIMILARITY
) -> DataFrame:
    """Estimate each successor's share of a retired code's trade, for restating prior years."""
    inputs = Inputs(spark, data_dir)
    yearly_trade_df = aggregate_yearly_trade(
        extract_export_amounts(inputs.observations())
    )
    return compute_successor_weights(
        editions.find_successors(inputs.masters()), yearly_trade_df, min_similarity
    )


def restated_exports(
    spark: SparkSession, data_dir: str, *, min_similarity: float = MIN_LINK_SIMILARITY
) -> DataFrame:
    """Compute each code's year-over-year growth, including its predecessors' prior-year trade."""
    inputs = Inputs(spark, data_dir)
    yearly_trade_df = aggregate_yearly_trade(
        extract_export_amounts(inputs.observations())
    )
    weights_df = compute_successor_weights(
        editions.find_successors(inputs.masters()), yearly_trade_df, min_similarity
    )
    return compute_restated_growth(weights_df, yearly_trade_df)
