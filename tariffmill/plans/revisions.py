"""Jobs that track revisions to published observations."""

from pyspark.sql import DataFrame, SparkSession

from tariffmill.analytics.triangle import compute_vintage_totals
from tariffmill.operators import vintages
from tariffmill.sources.inputs import Inputs
from tariffmill.stores.history import HistoryStore
from tariffmill.workspace import resolve_output_dir


def revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observations added, removed or changed between a month's first and latest pulls."""
    inputs = Inputs(spark, data_dir)
    return vintages.diff_revisions(inputs.observations(), inputs.revisions())


def observation_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of observation values by pull range in ``history_store/``.

    First-published observations are pull 1. New pulls and pulls with late-arriving rows are
    merged in.
    """
    inputs = Inputs(spark, data_dir)
    store = HistoryStore(
        spark, f"{resolve_output_dir(spark, output_dir)}/history_store"
    )
    store.merge(vintages.as_first_pull(inputs.observations()))
    store.merge(inputs.revisions())
    return store.read()


def revision_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's totals by chapter as of the end of every later month.

    This shows how long totals take to stabilize as late-arriving rows and revisions come in.
    """
    inputs = Inputs(spark, data_dir)
    first_pull_df = vintages.as_first_pull(inputs.observations())
    return compute_vintage_totals(first_pull_df.unionByName(inputs.revisions()))
