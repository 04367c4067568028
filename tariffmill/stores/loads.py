"""A multi-month fact load that can be interrupted at any point and resumed."""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffmill.functions.measures import whole_number
from tariffmill.operators.facts import Lookups, product_pairs
from tariffmill.schemas import FACT_SCHEMA, PERIOD_KEY
from tariffmill.session import bounded_tasks
from tariffmill.sinks.tables import Partition, Table, partition_filter, list_partitions
from tariffmill.stores.facts import save_facts
from tariffmill.stores.progress import compute_month_fingerprints

_FINISHED_MONTHS_SCHEMA = (
    "period_year int, period_month int, fingerprint bigint, run_no int"
)


class MonthlyLoader:
    """Writes ``facts/`` in batches of months, then commits each batch to ``finished_months/``.

    If a run stops between the write and the commit, :meth:`read` excludes the uncommitted months
    and the next run overwrites them.
    """

    def __init__(self, observations: DataFrame, lookups: Lookups, folder: str):
        spark = observations.sparkSession
        self._observations = observations
        self._lookups = lookups
        self._facts = Table(spark, f"{folder}/facts", FACT_SCHEMA, PERIOD_KEY)
        self._finished = Table(
            spark, f"{folder}/finished_months", _FINISHED_MONTHS_SCHEMA
        )

    def run(self, months_per_commit: int, until: Partition | None = None) -> None:
        """Load pending months in order under the next ``run_no``, through ``until`` if given.

        A committed month becomes pending again when its input changes (e.g. late-arriving data).
        """
        committed = self._latest()
        run_no = (committed.agg(F.max("run_no")).first()[0] or 0) + 1
        fingerprints = compute_month_fingerprints(self._observations, self._lookups)
        pending_months = list_partitions(
            fingerprints.join(committed, fingerprints.columns, "anti"),
            fingerprints.columns,
        )
        months_to_load = [
            month for month in pending_months if until is None or month[:2] <= until
        ]
        for batch in batched(months_to_load, months_per_commit):
            periods = [month[:2] for month in batch]
            batch_df = self._observations.filter(partition_filter(PERIOD_KEY, periods))
            with bounded_tasks(batch_df.sparkSession, batch_df):
                save_facts(
                    self._facts,
                    product_pairs(batch_df, self._lookups),
                    self._lookups,
                    periods,
                )
            self._finished.append_values([(*month, run_no) for month in batch])

    def read(self) -> DataFrame:
        """Return facts for committed months only, with the ``run_no`` that loaded them."""
        return self._facts.read().join(
            self._latest().drop("fingerprint"), list(PERIOD_KEY)
        )

    def summary(self) -> DataFrame:
        """Return fact and dataset counts, total parseable amount and ``run_no`` per committed month."""
        by_month = self.read().groupBy(*PERIOD_KEY)
        return by_month.agg(
            F.count("*").alias("n_facts"),
            F.count_distinct("dataset_id").alias("n_datasets"),
            F.zeroifnull(F.sum(whole_number(F.col("amount")))).alias("amount_total"),
            F.max("run_no").alias("run_no"),
        )

    def _latest(self) -> DataFrame:
        by_month = self._finished.read().groupBy(*PERIOD_KEY)
        return by_month.agg(
            F.max_by("fingerprint", "run_no").alias("fingerprint"),
            F.max("run_no").alias("run_no"),
        )
