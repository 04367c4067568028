"""Yearly master data with draft edits merged in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmill.operators.drafts import (
    PRECEDENCE_ORDER,
    YEAR_CODE_KEY,
    get_latest_draft_rows,
)
from tariffmill.schemas import INPUT_SCHEMAS
from tariffmill.sinks.tables import Table, partition_filter, list_partitions
from tariffmill.stores.progress import FingerprintLog, compute_fingerprints
from tariffmill.workspace import stage

_PARTITION_COLUMNS = ("edition_year",)


class MasterStore:
    """A master table partitioned by year that tracks the source draft row of each merged row."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = INPUT_SCHEMAS["master_drafts"]
        self._masters = Table(spark, f"{folder}/masters", schema, _PARTITION_COLUMNS)
        self._years = FingerprintLog(
            spark, f"{folder}/loaded_years", "edition_year int"
        )

    def load(self, masters: DataFrame) -> None:
        """Load new or changed years of unedited master data, preserving merged draft rows."""
        changed_entries = self._years.changed(
            compute_fingerprints(masters, _PARTITION_COLUMNS)
        )
        if years := list_partitions(changed_entries, _PARTITION_COLUMNS):
            merged_drafts = self._masters.read(years).filter(
                F.col("draft_id").isNotNull()
            )
            unedited = masters.filter(partition_filter(_PARTITION_COLUMNS, years)).join(
                merged_drafts, YEAR_CODE_KEY, "anti"
            )
            self._masters.replace(
                unedited.unionByName(merged_drafts, allowMissingColumns=True)
            )
            self._years.record(changed_entries)

    def merge(self, drafts: DataFrame) -> None:
        """Upsert the latest draft row for each year and code, replacing all stored rows for that key.

        Previously merged rows are included in the ranking, so the result is independent of merge
        order. Only years in which a latest draft row has changed are rewritten.
        """
        merged_drafts = self.read().filter(F.col("draft_id").isNotNull())
        latest_drafts = get_latest_draft_rows(drafts.unionByName(merged_drafts))
        upserts = stage(
            latest_drafts.join(
                merged_drafts, [*YEAR_CODE_KEY, *PRECEDENCE_ORDER], "left_anti"
            )
        )
        self._masters.replace_keys(upserts.select(*YEAR_CODE_KEY), upserts)

    def read(self) -> DataFrame:
        """Return all master rows. Unedited rows have null ``draft_id``, ``saved_at`` and ``row_no``."""
        return self._masters.read()
