"""Partitioned Parquet tables with dynamic partition overwrite."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tariffmill.joins import join_null_safe
from tariffmill.session import MAX_OPEN_FILES
from tariffmill.workspace import find_any_file, exists

Partition = tuple[int, ...]

# Explicit partition values, or a DataFrame whose rows identify the partitions.
PartitionScope = Collection[Partition] | DataFrame

# Default buffer sizes per open Parquet file: a row group, plus a page and a dictionary per column.
_BUFFER_BYTES = {
    "parquet.block.size": 128 << 20,
    "parquet.page.size": 1 << 20,
    "parquet.dictionary.page.size": 1 << 20,
}


def list_partitions(df: DataFrame, columns: Sequence[str]) -> list[Partition]:
    """Return the sorted distinct values of the partition columns, one tuple per partition."""
    return sorted(tuple(row) for row in df.select(*columns).distinct().collect())


def partition_filter(
    columns: Sequence[str], partitions: Collection[Partition]
) -> Column:
    """Build a predicate for exactly these partitions that allows partition and row group pruning.

    The partitions may specify values for only a prefix of ``columns``.
    """
    first, *rest = columns
    values = sorted({partition[0] for partition in partitions})
    if all(len(partition) == 1 for partition in partitions):
        return F.col(first).isin(values)
    values_by_suffixes = defaultdict(list)
    for value in values:
        suffixes = frozenset(
            partition[1:] for partition in partitions if partition[0] == value
        )
        values_by_suffixes[suffixes].append(value)
    clauses = [
        F.col(first).isin(group) & partition_filter(rest, suffixes)
        for suffixes, group in values_by_suffixes.items()
    ]
    return (
        clauses[0]
        if len(clauses) == 1
        else F.col(first).isin(values) & reduce(or_, clauses)
    )


@dataclass(frozen=True)
class Table:
    """A Parquet table partitioned by non-null integer columns.

    Writes use Spark's dynamic partition overwrite: new files become visible only when the whole
    write has succeeded, so a lost executor leaves no partial output, and a write may read the
    partitions that it replaces. Concurrent writes to a table are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    partition_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return exists(self.spark, self.path)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. A missing table reads as empty."""
        df = self._scan().select(*self._columns()) if self.exists() else self.no_rows()
        if partitions is None:
            return df
        return df.filter(partition_filter(self.partition_by, partitions))

    def no_rows(self) -> DataFrame:
        """Return a DataFrame with the table's schema that the optimizer knows to be empty."""
        nulls = (
            F.lit(None).cast(column.dataType).alias(column.name)
            for column in self._struct()
        )
        return self.spark.range(0).select(*nulls).filter(F.lit(False))

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._save(self.cluster(df), "append")

    def append_values(self, values: Sequence[tuple]) -> None:
        """Append a few metadata rows, given as tuples, as a single file."""
        arrow_table = pa.Table.from_pylist(
            [dict(zip(self._columns(), row)) for row in values]
        )
        self._save(
            self.spark.createDataFrame(arrow_table, self._struct()).coalesce(1),
            "append",
        )

    def cluster(self, df: DataFrame, *split_by: str) -> DataFrame:
        """Rebalance by the partition columns and ``split_by`` to avoid writing many small files."""
        # Unlike a repartition, a rebalance splits a skewed partition across several tasks.
        return df.hint("rebalance", *self.partition_by, *split_by)

    def replace(self, df: DataFrame, covering: PartitionScope = ()) -> None:
        """Overwrite the partitions present in ``df`` and leave the others untouched.

        Partitions in ``covering`` are truncated if ``df`` has no rows for them.
        """
        self.replace_unshuffled(self.cluster(df), covering)

    def replace_sorted(
        self, df: DataFrame, sort_columns: Sequence[str], covering: PartitionScope = ()
    ) -> None:
        """:meth:`replace` with one sorted file per partition, for partitions of bounded size."""
        repartitioned = df.repartition(*self.partition_by)
        self.replace_unshuffled(
            repartitioned.sortWithinPartitions(*self.partition_by, *sort_columns),
            covering,
        )

    def replace_keys(self, keys: DataFrame, df: DataFrame) -> None:
        """Upsert by key: delete the stored rows that match ``keys`` and insert ``df``.

        ``keys`` must include the partition columns. Only affected partitions are rewritten, and
        their retained rows are not shuffled.
        """
        if not self.exists():
            self.replace(df)
        elif affected_partitions := list_partitions(keys, self.partition_by):
            retained = join_null_safe(
                self.read(affected_partitions), keys, keys.columns, "left_anti"
            )
            inserts = self.cluster(df.select(*self._columns()))
            self.replace_unshuffled(
                retained.unionByName(inserts), covering=affected_partitions
            )

    def replace_unshuffled(self, df: DataFrame, covering: PartitionScope = ()) -> None:
        """:meth:`replace` without a shuffle, for when each task holds only a few partitions."""
        folders = self._folders(covering) if self.exists() else []
        old_files = {folder: find_any_file(self.spark, folder) for folder in folders}
        self._save(df, "overwrite")
        for folder, old_file in old_files.items():
            is_stale = old_file is not None and exists(self.spark, old_file)
            if is_stale:
                self._writer(self.no_rows().drop(*self.partition_by)).save(
                    folder, mode="overwrite"
                )

    def _struct(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    def _columns(self) -> list[str]:
        return self._struct().fieldNames()

    def _folders(self, partitions: PartitionScope) -> list[str]:
        if isinstance(partitions, DataFrame):
            partitions = list_partitions(partitions, self.partition_by)
        specs = (
            map("{}={}".format, self.partition_by, partition)
            for partition in partitions
        )
        return ["/".join([self.path, *spec]) for spec in specs]

    def _save(self, df: DataFrame, mode: str) -> None:
        writer = self._writer(df.select(*self._columns())).partitionBy(
            list(self.partition_by)
        )
        writer.option("partitionOverwriteMode", "dynamic").save(self.path, mode=mode)

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")


@dataclass(frozen=True)
class UnshuffledTable(Table):
    """A table with few partitions that is written without a shuffle.

    Each task writes one file per partition, so a skewed partition is written by all tasks that read
    it. A task's ``n_open`` files share the buffer memory of ``MAX_OPEN_FILES`` default writers.
    """

    n_open: int = MAX_OPEN_FILES

    def cluster(self, df: DataFrame, *split_by: str) -> DataFrame:
        return df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        scale = MAX_OPEN_FILES / max(self.n_open, MAX_OPEN_FILES)
        buffer_sizes = {
            option: int(scale * n_bytes) for option, n_bytes in _BUFFER_BYTES.items()
        }
        return super()._writer(df).options(**buffer_sizes)
