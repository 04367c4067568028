"""Fact table storage: write monthly partitions, apply revised statistics and correct labels."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tariffmill.operators.drafts import YEAR_CODE_KEY, get_latest_draft_rows
from tariffmill.operators.facts import (
    MASTER_LABELS,
    PRODUCT_KEY,
    Lookups,
    enrich_pairs,
    select_master_labels,
    product_pairs,
)
from tariffmill.operators.pairing import SHARD_COLUMN
from tariffmill.operators.vintages import as_first_pull, get_latest_pulls
from tariffmill.schemas import (
    DATASET_PERIOD_KEY,
    FACT_SCHEMA,
    INPUT_SCHEMAS,
    MASTER_COLUMNS,
    PERIOD_KEY,
    PULL_KEY,
    PULL_SCHEMA,
)
from tariffmill.session import bounded_tasks
from tariffmill.sinks.tables import PartitionScope, Table, list_partitions
from tariffmill.stores.progress import (
    FingerprintLog,
    compute_fact_fingerprints,
    filter_pending_rows,
)
from tariffmill.workspace import stage

_LABEL_LINEAGE_COLUMNS = ("draft_id", "listing_no")
_CORRECTION_COLUMNS = (*MASTER_LABELS, "draft_id")


def save_facts(
    table: Table,
    pairs: DataFrame,
    lookups: Lookups,
    covering: PartitionScope = (),
    from_master: Sequence[str] = (),
) -> None:
    """Overwrite monthly partitions of ``table`` with facts from ``pairs``, without shuffling labels."""
    table.replace_unshuffled(
        enrich_pairs(table.cluster(pairs, SHARD_COLUMN), lookups, from_master), covering
    )


class FactStore:
    """A fact table partitioned by month, with a log of the applied pulls and corrections.

    In addition to the fact columns, each row has its ``pull_no``, the ``draft_id`` of its labels,
    and ``listing_no``, which numbers the copies of a fact whose code is duplicated in the master.
    An interrupted update can be completed by rerunning it.
    """

    def __init__(self, spark: SparkSession, folder: str, lookups: Lookups):
        schema = f"{FACT_SCHEMA}, pull_no int, draft_id bigint, listing_no int"
        self._facts = Table(spark, f"{folder}/facts", schema, PERIOD_KEY)
        self._pulls = FingerprintLog(spark, f"{folder}/loaded_pulls", PULL_SCHEMA)
        self._corrections = Table(
            spark, f"{folder}/corrections", INPUT_SCHEMAS["master_drafts"]
        )
        self._lookups = lookups

    def load(self, observations: DataFrame) -> None:
        """Load initially published observations as the first pull, via :meth:`apply_revisions`."""
        self.apply_revisions(as_first_pull(observations))

    def apply_revisions(self, revisions: DataFrame) -> None:
        """Overwrite each dataset and month with its latest pull, even if that pull has no facts.

        Pulls older than one already applied are ignored. A pull is reapplied if its rows have
        changed (e.g. late-arriving data), or if the master or other lookup tables have changed.
        """
        fingerprints = stage(
            compute_fact_fingerprints(revisions, self._lookups, PULL_KEY)
        )
        latest_pulls = get_latest_pulls(
            fingerprints.select(*PULL_KEY).unionByName(self._pulls.keys())
        )
        pending_pulls = self._pulls.changed(
            fingerprints.join(latest_pulls, list(PULL_KEY), "left_semi")
        )
        if pending_pulls.isEmpty():
            return
        pending_rows = filter_pending_rows(
            revisions, pending_pulls, fingerprints, PULL_KEY
        )
        lookups = self._corrected_lookups()
        with bounded_tasks(revisions.sparkSession, revisions):
            pairs = product_pairs(pending_rows, self._lookups, keep=["pull_no"])
            if self._facts.exists():
                revised_facts = enrich_pairs(pairs, lookups, _LABEL_LINEAGE_COLUMNS)
                self._facts.replace_keys(
                    pending_pulls.select(*DATASET_PERIOD_KEY), revised_facts
                )
            else:
                save_facts(
                    self._facts, pairs, lookups, from_master=_LABEL_LINEAGE_COLUMNS
                )
        self._pulls.record(pending_pulls)

    def relabel(self, drafts: DataFrame) -> None:
        """Update stored facts with the labels of the latest draft row for their year and code.

        Source observations are not needed, and only partitions with outdated labels are rewritten.
        """
        existing_corrections = self._corrections.read()
        incoming_corrections = get_latest_draft_rows(drafts)
        self._corrections.append(
            incoming_corrections.join(
                existing_corrections, ["draft_id", "row_no"], "left_anti"
            )
        )
        latest_drafts = stage(get_latest_draft_rows(self._corrections.read()))
        labels = select_master_labels(latest_drafts, keep=["draft_id"])
        corrections = labels.select(
            *PRODUCT_KEY, F.struct(*_CORRECTION_COLUMNS).alias("new")
        )
        correction = F.col("new")

        is_outdated = ~F.col("draft_id").eqNullSafe(correction["draft_id"])
        outdated_facts = self.read().join(corrections, PRODUCT_KEY).filter(is_outdated)
        if affected_partitions := list_partitions(outdated_facts, PERIOD_KEY):
            updates = {
                c: F.when(correction.isNull(), F.col(c)).otherwise(correction[c])
                for c in _CORRECTION_COLUMNS
            }
            existing_facts = self._facts.read(affected_partitions)
            with bounded_tasks(existing_facts.sparkSession, existing_facts):
                self._facts.replace_unshuffled(
                    existing_facts.join(corrections, PRODUCT_KEY, "left")
                    .filter(correction.isNull() | (F.zeroifnull("listing_no") <= 1))
                    .withColumns(updates)
                )

    def read(self) -> DataFrame:
        """Return all stored facts."""
        return self._facts.read()

    def _corrected_lookups(self) -> Lookups:
        """Return the lookups with all recorded corrections applied and lineage on each master row."""
        latest_drafts = get_latest_draft_rows(self._corrections.read())
        unedited = self._lookups.masters.join(latest_drafts, YEAR_CODE_KEY, "left_anti")
        masters = unedited.unionByName(latest_drafts, allowMissingColumns=True)
        listing_no = F.row_number().over(
            Window.partitionBy(*YEAR_CODE_KEY).orderBy(*MASTER_COLUMNS)
        )
        return replace(
            self._lookups, masters=stage(masters.withColumn("listing_no", listing_no))
        )
