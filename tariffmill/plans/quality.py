"""Data quality jobs for ingested statistics and their lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from tariffmill.analytics.amounts import extract_export_amounts
from tariffmill.operators import validation
from tariffmill.operators.catalog import validate_reference_lists
from tariffmill.sources.inputs import Inputs
from tariffmill.stores.quarantine import QuarantineStore
from tariffmill.workspace import resolve_output_dir


def lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries in the manually maintained lookups that would fan out or miss in a join."""
    inputs = Inputs(spark, data_dir)
    return validate_reference_lists(
        inputs.chapters(), inputs.catalog(), inputs.countries()
    )


def pairing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cells where joining amounts to quantities drops or duplicates rows."""
    return validation.find_pairing_problems(Inputs(spark, data_dir).observations())


def observation_quarantine(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate observations, store them as accepted or quarantined, and return reject reasons.

    Writes ``accepted_observations/`` and ``quarantined_observations/``, both partitioned by month.
    """
    store = QuarantineStore(spark, resolve_output_dir(spark, output_dir))
    store.sort_out(Inputs(spark, data_dir).observations())
    return store.quarantine.read().select("obs_id", "reasons", "n_copies")


def quarantine_replay(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Repair and accept quarantined observations whose code or value was only misformatted.

    The observations are first stored as in :func:`observation_quarantine`. Both the result and
    ``observation_repairs/`` contain each quarantined row's original and repaired values, and the
    checks it still fails.
    """
    inputs = Inputs(spark, data_dir)
    store = QuarantineStore(spark, resolve_output_dir(spark, output_dir))
    store.sort_out(inputs.observations())
    store.replay(inputs.masters())
    return store.repairs.read().drop(*store.repairs.partition_by)


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum trade for codes missing from their year's master, with the nearest editions listing them."""
    inputs = Inputs(spark, data_dir)
    return validation.find_unknown_codes(
        extract_export_amounts(inputs.observations()), inputs.masters()
    )


def unit_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose reported unit differs from the master unit that their facts use."""
    inputs = Inputs(spark, data_dir)
    return validation.find_unit_mismatches(inputs.observations(), inputs.masters())


def unmapped_countries(
    spark: SparkSession,
    data_dir: str,
    *,
    max_distance: int = validation.MAX_EDIT_DISTANCE
) -> DataFrame:
    """List destination names with no region, and the closest fuzzy match in the country lookup."""
    inputs = Inputs(spark, data_dir)
    return validation.find_unmapped_countries(
        inputs.observations(), inputs.countries(), max_distance
    )


def subtotal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each published heading subtotal with the sum of the products under it."""
    return validation.compare_subtotals(Inputs(spark, data_dir).observations())
