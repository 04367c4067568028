"""Log-structured streaming state: micro-batches are appended and compacted incrementally.

Compaction follows a binary counter. After ``n`` batches there is one *level* per set bit in ``n``,
and level ``k`` holds ``2**k`` batches. Each batch writes one level and merges all lower levels into
it. As a result, every second batch writes only its own rows, a row is rewritten at most ``log2(n)``
times, and there are at most ``log2(n) + 1`` levels.

A batch never modifies a level it reads, so replays are idempotent. Superseded levels stay on disk
until their directory is reused, so read a journal through this class rather than as plain Parquet.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tariffmill.joins import join_null_safe
from tariffmill.session import meanwhile
from tariffmill.sinks.tables import Table

# Maximum number of distinct values per key column to push down into a journal scan.
MAX_PUSHDOWN_VALUES = 2000


@dataclass(frozen=True)
class Journal:
    """State rows sorted by ``keys`` to enable Parquet data skipping on key lookups.

    ``condense`` optionally compacts rows from multiple batches, but must only combine rows with
    equal keys. Each level is partitioned by ``partition_by``, which must be a prefix of ``keys``.

    If ``shuffle_batches`` is false, a single-batch level is only sorted within each file. Its rows
    are repartitioned by key during compaction.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: Sequence[str]
    condense: Callable[[DataFrame], DataFrame] | None = None
    partition_by: Sequence[str] = ()
    shuffle_batches: bool = True

    def read(self) -> DataFrame:
        """Return the rows of all recorded batches."""
        batch_counts = self._count(0).read().union(self._count(1).read())
        return self._merged(self._levels(batch_counts.agg(F.max("id")).first()[0] or 0))

    def before(self, batch_id: int, keys_df: DataFrame) -> DataFrame:
        """Return the rows recorded before ``batch_id`` whose keys appear in ``keys_df``."""
        if not batch_id:
            return self._merged([])
        lookup_keys = keys_df.select(*self.keys).distinct()
        pushdown_filter = _build_pushdown_filter(lookup_keys)
        levels = [level.filter(pushdown_filter) for level in self._levels(batch_id)]
        return join_null_safe(self._merged(levels), lookup_keys, self.keys, "left_semi")

    def record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch to the journal. Every batch must be recorded, even if it is empty."""
        n_batches = batch_id + 1
        level_no = (n_batches & -n_batches).bit_length() - 1
        level = self._level(level_no)
        merged = self._merged(
            [
                batch_df.select(level.no_rows().columns),
                *self._levels(batch_id)[:level_no],
            ]
        )
        if level_no or self.shuffle_batches:
            # Salt with the row hash so that a skewed key can be split across range partitions.
            merged = merged.repartitionByRange(*self.keys, F.xxhash64(*merged.columns))
        writer = merged.sortWithinPartitions(*self.keys).write.partitionBy(
            list(self.partition_by)
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            level.path, mode="overwrite"
        )
        count_df = self.spark.range(n_batches, n_batches + 1, numPartitions=1)
        count_df.write.parquet(self._count(n_batches).path, mode="overwrite")

    def reads_once(self, batch_id: int) -> bool:
        """Check whether :meth:`record` writes this batch in one pass, without range partition sampling."""
        return not self.shuffle_batches and batch_id % 2 == 0

    def recording(
        self, batch_df: DataFrame, batch_id: int
    ) -> AbstractContextManager[None]:
        """Run :meth:`record` concurrently with the ``with`` block that processes the batch."""
        return meanwhile(self.spark, lambda: self.record(batch_df, batch_id))

    def _level(self, level_no: int) -> Table:
        return Table(self.spark, f"{self.path}/level-{level_no}", self.schema)

    def _levels(self, n_batches: int) -> list[DataFrame]:
        level_numbers = range(n_batches.bit_length())
        return [
            self._level(level_no).read()
            for level_no in level_numbers
            if n_batches >> level_no & 1
        ]

    def _count(self, n_batches: int) -> Table:
        """Return the batch count table, alternating between two paths so that one is always intact."""
        return Table(self.spark, f"{self.path}/count-{n_batches % 2}", "id bigint")

    def _merged(self, dfs: list[DataFrame]) -> DataFrame:
        combined = reduce(DataFrame.unionByName, dfs or [self._level(0).no_rows()])
        return self.condense(combined) if self.condense and len(dfs) > 1 else combined


def register(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str]
) -> Journal:
    """Create a last-write-wins journal that keeps the rows with the highest ``batch_id`` per key."""

    def get_latest_rows(df: DataFrame) -> DataFrame:
        recency_rank = F.rank().over(
            Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
        )
        return df.withColumn("age", recency_rank).filter(F.col("age") == 1).drop("age")

    return Journal(spark, path, f"{schema}, batch_id bigint", keys, get_latest_rows)


def _build_pushdown_filter(lookup_keys: DataFrame) -> Column:
    """Build a Parquet pushdown predicate from the low-cardinality columns of ``lookup_keys``."""
    cardinalities = lookup_keys.agg(
        *map(F.approx_count_distinct, lookup_keys.columns)
    ).first()
    pushdown_columns = [
        name
        for name, n in zip(lookup_keys.columns, cardinalities)
        if n <= MAX_PUSHDOWN_VALUES
    ]
    value_sets = (
        lookup_keys.agg(*map(F.collect_set, pushdown_columns)).first()
        if pushdown_columns
        else ()
    )
    predicates = (
        F.col(name).isin(values) | F.col(name).isNull()
        for name, values in zip(pushdown_columns, value_sets)
    )
    return reduce(lambda acc, predicate: acc & predicate, predicates, F.lit(True))
