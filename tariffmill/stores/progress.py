"""Change detection for incremental loads, based on persisted input fingerprints.

Each run compares fingerprints and rebuilds only the keys whose input is new or has changed.
Inputs are assumed to be cumulative: they hold the complete data for every key they contain.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tariffmill.operators.catalog import get_listed_datasets
from tariffmill.operators.facts import Lookups
from tariffmill.schemas import DATASET_PERIOD_KEY, PERIOD_KEY
from tariffmill.sinks.tables import Table
from tariffmill.workspace import stage

# Sentinel fingerprint for a key that is being rebuilt; it does not match any real input.
UNFINISHED_FINGERPRINT = 0


def compute_fingerprints(
    df: DataFrame,
    keys: Sequence[str] = (),
    output_column: str = "fingerprint",
    *,
    counted: bool = False,
) -> DataFrame:
    """Compute an order-independent hash of the rows for each key.

    If ``counted`` is true, also compute ``n_rows`` per key in the same scan.
    """
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    fingerprint = F.xxhash64(
        F.count("*"), F.bit_xor("row"), F.sum(F.shiftright("row", 40))
    )
    count_aggs = [F.count("*").alias("n_rows")] if counted else []
    return (
        df.select(*keys, row_hash.alias("row"))
        .groupBy(*keys)
        .agg(fingerprint.alias(output_column), *count_aggs)
    )


def compute_fact_fingerprints(
    df: DataFrame, lookups: Lookups, keys: Sequence[str]
) -> DataFrame:
    """Combine :func:`compute_fingerprints` of the statistics and the lookups their facts depend on.

    ``keys`` must include the dataset and the period.
    """
    masters = lookups.masters.withColumnRenamed("edition_year", "period_year")
    listed_datasets = get_listed_datasets(lookups.catalog, lookups.category).withColumn(
        "listed", F.lit(True)
    )
    lookup_fingerprints = (
        compute_fingerprints(table).scalar()
        for table in (lookups.countries, lookups.month_codes)
    )
    return (
        compute_fingerprints(df, keys, "own")
        .join(
            compute_fingerprints(masters, ["period_year"], "master"),
            "period_year",
            "left",
        )
        .join(listed_datasets, ["dataset_id", "period_year"], "left")
        .select(
            *keys,
            F.xxhash64("own", "master", "listed", *lookup_fingerprints).alias(
                "fingerprint"
            ),
        )
    )


def compute_month_fingerprints(df: DataFrame, lookups: Lookups) -> DataFrame:
    """Aggregate :func:`compute_fact_fingerprints` into one fingerprint per month."""
    return compute_fingerprints(
        compute_fact_fingerprints(df, lookups, DATASET_PERIOD_KEY), PERIOD_KEY
    )


def filter_pending_rows(
    df: DataFrame,
    pending_keys: DataFrame,
    input_keys: DataFrame,
    key_columns: Sequence[str],
) -> DataFrame:
    """Filter ``df`` to ``pending_keys``, a subset of ``input_keys`` (all keys in ``df``).

    If every key is pending, as in an initial load, the join is skipped to avoid a possible full shuffle.
    """
    if pending_keys.count() == input_keys.count():
        return df.dropna(subset=list(key_columns))
    return df.join(pending_keys, list(key_columns), "left_semi")


class FingerprintLog:
    """An append-only log of the input ``fingerprint`` each key was last built from.

    If a job stops between building and recording, the next run rebuilds and overwrites those keys.
    A null fingerprint is a *tombstone*: the key is no longer in the input and its rows were deleted.
    """

    def __init__(self, spark: SparkSession, path: str, key_schema: str):
        self._keys = StructType.fromDDL(key_schema).fieldNames()
        self._entries = Table(
            spark, path, f"{key_schema}, fingerprint bigint, build_no int"
        )

    def keys(self) -> DataFrame:
        """Return the distinct keys that have been built."""
        return self._entries.read().select(self._keys).distinct()

    def changed(self, fingerprints: DataFrame) -> DataFrame:
        """Return the entries to record for keys whose fingerprint is new or has changed."""
        return stage(
            self._compared(fingerprints, "left").filter("differs").drop("differs")
        )

    def outdated(self, fingerprints: DataFrame, together: Sequence[str]) -> DataFrame:
        """Like :meth:`changed`, but treat the input as a full snapshot and tombstone missing keys.

        Keys with equal values in the ``together`` columns share a partition, so all of them are rebuilt.
        """
        comparison = stage(self._compared(fingerprints, "full"))
        affected_partitions = comparison.filter("differs").select(*together).distinct()
        return stage(
            comparison.join(affected_partitions, list(together), "left_semi").drop(
                "differs"
            )
        )

    def record(self, entries: DataFrame) -> None:
        """Append entries from :meth:`changed` to mark their keys as built."""
        self._entries.append(entries)

    @contextmanager
    def rebuilding(self, entries: DataFrame) -> Iterator[None]:
        """Mark keys as unfinished while the ``with`` block rebuilds them, then :meth:`record` them.

        If the block fails, the keys stay pending even if their input reverts to its previous state.
        """
        self.record(
            entries.withColumn(
                "fingerprint", F.lit(UNFINISHED_FINGERPRINT).cast("bigint")
            )
        )
        yield
        self.record(entries.withColumn("build_no", F.col("build_no") + 1))

    def _compared(self, fingerprints: DataFrame, how: str) -> DataFrame:
        by_key = self._entries.read().groupBy(self._keys)
        latest_entries = by_key.agg(
            F.max_by("fingerprint", "build_no").alias("recorded"),
            F.max("build_no").alias("builds"),
        )
        has_changed = ~F.col("fingerprint").eqNullSafe(F.col("recorded"))
        build_no = (F.zeroifnull("builds") + 1).alias("build_no")
        return fingerprints.join(latest_entries, self._keys, how).select(
            *self._keys, "fingerprint", build_no, has_changed.alias("differs")
        )
