"""Versioned tables in which each write creates a new full snapshot."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tariffmill.sinks.tables import Table
from tariffmill.workspace import glob_paths


@dataclass(frozen=True)
class VersionedTable:
    """Parquet snapshots in ``version=<n>`` folders. The latest committed version is current.

    A failed write therefore has no effect, and a reader keeps the version that it started with.
    Old versions are never deleted.
    """

    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        """Read the current version. A missing table reads as empty."""
        return self._version(self._last("/_SUCCESS")).read()

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` as the new current version."""
        self._version(self._last() + 1).append(df)

    def _last(self, suffix: str = "") -> int:
        paths = glob_paths(self.spark, self.path, [f"version=*{suffix}"])
        versions = (int(path.removesuffix(suffix).rpartition("=")[2]) for path in paths)
        return max(versions, default=0)

    def _version(self, version: int) -> Table:
        return Table(self.spark, f"{self.path}/version={version}", self.schema)
