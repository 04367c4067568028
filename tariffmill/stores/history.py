"""Version history (SCD Type 2) of each published figure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmill.operators import vintages
from tariffmill.schemas import DATASET_PERIOD_KEY, PERIOD_KEY, PULL_KEY, PULL_SCHEMA
from tariffmill.session import bounded_tasks
from tariffmill.sinks.tables import Table, list_partitions
from tariffmill.stores.progress import (
    FingerprintLog,
    compute_fingerprints,
    filter_pending_rows,
)
from tariffmill.workspace import stage

_HISTORY_SCHEMA = (
    "dataset_id string, period_year int, period_month int, hs_code string, measure_label string, "
    "customs string, country string, year string, from_pull int, to_pull int, value string"
)


class HistoryStore:
    """Figure versions partitioned by month, with a log of the merged pulls."""

    def __init__(self, spark: SparkSession, folder: str):
        self._history = Table(spark, f"{folder}/history", _HISTORY_SCHEMA, PERIOD_KEY)
        self._pulls = FingerprintLog(spark, f"{folder}/merged_pulls", PULL_SCHEMA)

    def merge(self, df: DataFrame) -> None:
        """Merge new or changed pulls into the version history. ``df`` must contain complete pulls.

        The history of a revised dataset and month is expanded into a snapshot per known pull, then
        rebuilt with the new pulls, so a late-arriving pull is inserted in the correct order.
        """
        with bounded_tasks(df.sparkSession):
            fingerprints = stage(compute_fingerprints(df, PULL_KEY, counted=True))
        n_rows = fingerprints.agg(F.sum("n_rows")).first()[0] or 0
        with bounded_tasks(df.sparkSession, n_rows=n_rows):
            self._merge(df, fingerprints)

    def read(self) -> DataFrame:
        """Return all versions. Current versions have a null ``to_pull``."""
        return self._history.read()

    def _merge(self, df: DataFrame, fingerprints: DataFrame) -> None:
        changed_entries = self._pulls.changed(fingerprints)
        if changed_entries.isEmpty():
            return
        pending_pulls = changed_entries.select(*PULL_KEY)
        affected_keys = pending_pulls.select(*DATASET_PERIOD_KEY).distinct()
        existing_pulls = stage(
            self._pulls.keys()
            .join(pending_pulls, list(DATASET_PERIOD_KEY), "left_semi")
            .subtract(pending_pulls)
        )
        pulls = existing_pulls.unionByName(pending_pulls)
        figures = vintages.extract_figures(
            filter_pending_rows(df, pending_pulls, fingerprints, PULL_KEY)
        )
        if (
            pulls.groupBy(*DATASET_PERIOD_KEY)
            .count()
            .filter(F.col("count") > 1)
            .isEmpty()
        ):
            versions = vintages.build_initial_versions(figures)
        else:
            snapshots = vintages.get_figures_as_of(
                self._history.read(list_partitions(pending_pulls, PERIOD_KEY)),
                existing_pulls,
            )
            versions = stage(
                vintages.build_version_history(snapshots.unionByName(figures), pulls)
            )
        self._history.replace_keys(affected_keys, versions)
        self._pulls.record(changed_entries)
