"""A star schema of trade cells, with dimensions for product, destination and customs office.

Surrogate keys are hashes of natural keys, so they are stable across loads and can be assigned to
facts without a join.

A load can safely fail at any point. Dimension members are never deleted, and new ones are written
as a new table version before any fact references them. Months are marked as unfinished before they
are rewritten. The next load therefore always produces the same rows as a full rebuild.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmill.analytics.amounts import build_trade_cells
from tariffmill.joins import join_null_safe
from tariffmill.operators.facts import MASTER_LABELS, PRODUCT_KEY, select_master_labels
from tariffmill.schemas import (
    DATASET_PERIOD_KEY,
    DATASET_PERIOD_SCHEMA,
    PERIOD_KEY,
    string_columns_ddl,
)
from tariffmill.sinks.tables import Table, partition_filter, list_partitions
from tariffmill.sinks.versions import VersionedTable
from tariffmill.stores.progress import FingerprintLog, compute_fingerprints
from tariffmill.workspace import stage

# The natural key columns of each dimension.
DIMENSION_KEYS = {"product": PRODUCT_KEY, "country": ["country"], "office": ["customs"]}

_DIMENSION_SCHEMAS = {
    "product": f"period_year int, {string_columns_ddl('hs_code', *MASTER_LABELS)}",
    "country": string_columns_ddl("country", "region"),
    "office": string_columns_ddl("customs"),
}
_FACT_SCHEMA = (
    f"{DATASET_PERIOD_SCHEMA}, source string, "
    "product_key bigint, country_key bigint, office_key bigint, amount bigint, quantity bigint"
)


class TradeMart:
    """Manages ``facts/`` (partitioned by month), ``product/``, ``country/`` and ``office/``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._facts = Table(spark, f"{folder}/facts", _FACT_SCHEMA, PERIOD_KEY)
        self._loaded = FingerprintLog(
            spark, f"{folder}/loaded_months", DATASET_PERIOD_SCHEMA
        )
        self._dimensions = {
            name: VersionedTable(
                spark, f"{folder}/{name}", f"{name}_key bigint, {schema}"
            )
            for name, schema in _DIMENSION_SCHEMAS.items()
        }

    def load(
        self, figures: DataFrame, masters: DataFrame, countries: DataFrame
    ) -> None:
        """Rebuild months where a dataset's ``figures`` changed or were deleted, and refresh all labels.

        ``figures`` must contain all current observations, deduplicated and with their ``source``.
        A code duplicated in its year's master gets null labels. A country mapped to several regions
        gets the first in code point order.
        """
        figures = stage(figures)
        key_columns = list(DATASET_PERIOD_KEY)
        outdated_entries = self._loaded.outdated(
            compute_fingerprints(figures, key_columns), together=PERIOD_KEY
        )
        periods = list_partitions(outdated_entries, PERIOD_KEY)
        pending_figures = figures.filter(partition_filter(PERIOD_KEY, periods))
        cells = build_trade_cells(
            pending_figures.dropna(subset=key_columns), keep=["source"]
        )
        cells = stage(
            cells.withColumns({f"{name}_key": _key(name) for name in DIMENSION_KEYS})
        )

        label_aggs = (
            F.when(F.count("*") == 1, F.max(label)).alias(label)
            for label in MASTER_LABELS
        )
        labels = {
            "product": select_master_labels(masters)
            .groupBy(PRODUCT_KEY)
            .agg(*label_aggs),
            "country": countries.groupBy("country").agg(
                F.min("region").alias("region")
            ),
        }
        for name in DIMENSION_KEYS:
            self._add_members(name, cells, labels.get(name))
        if periods:
            with self._loaded.rebuilding(outdated_entries):
                self._facts.replace(cells, covering=periods)
        self.validate()

    def validate(self) -> None:
        """Check referential integrity: raise unless every fact matches exactly one row per dimension."""
        key_columns = [f"{name}_key" for name in DIMENSION_KEYS]
        key_rows = (
            self._facts.read()
            .unpivot([], key_columns, "column", "key")
            .withColumn("n", F.lit(0))
        )
        for column, dimension in zip(key_columns, self._dimensions.values()):
            key_rows = key_rows.union(
                dimension.read().select(F.lit(column), column, F.lit(1))
            )
        member_counts = key_rows.groupBy("column", "key").agg(F.sum("n").alias("n"))
        if violation := member_counts.filter(F.col("n") != 1).first():
            raise ValueError(
                f"{violation['n']} members have the {violation['column']} {violation['key']}"
            )

    def read(self) -> DataFrame:
        """Return the stored facts joined to all three dimensions."""
        facts = self._facts.read()
        for name, dimension in self._dimensions.items():
            facts = facts.join(dimension.read().drop("period_year"), f"{name}_key")
        return facts

    def _add_members(
        self, name: str, cells: DataFrame, labels: DataFrame | None
    ) -> None:
        """Write a new version of a dimension if its members or labels have changed."""
        dimension = self._dimensions[name]
        key_columns = [f"{name}_key", *DIMENSION_KEYS[name]]
        existing_members = dimension.read()
        members = (
            cells.select(key_columns)
            .union(existing_members.select(key_columns))
            .distinct()
        )
        if labels is not None:
            members = join_null_safe(members, labels, DIMENSION_KEYS[name], "left")
        members = stage(members.select(existing_members.columns))
        if not members.subtract(existing_members).isEmpty():
            dimension.replace(members)


def _key(dimension: str) -> Column:
    return F.xxhash64(
        *DIMENSION_KEYS[dimension], *map(F.isnull, DIMENSION_KEYS[dimension])
    )
