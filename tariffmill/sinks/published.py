"""Published masters and monthly facts, stored as UTF-8 CSV with Japanese headers."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tariffmill.schemas import (
    CSV_HEADERS,
    FACT_COLUMNS,
    MASTER_COLUMNS,
    PERIOD_KEY,
    string_columns_ddl,
)
from tariffmill.sinks.tables import Table

# Quotes are doubled and nothing is trimmed, so any text survives a round trip. The fixed line
# separator keeps the reader from normalising line breaks inside values.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Master rows are published in tariff schedule order.
TARIFF_SORT_COLUMNS = ("chapter", "row_no")


@dataclass(frozen=True)
class CsvTable(Table):
    """A :class:`Table` stored as CSV. ``''`` is read back as null; all other text is unchanged.

    ``headers`` maps column names to CSV headers where they differ. Writes use the ``compression``
    codec, such as ``gzip``; reads infer the codec from the file extension.
    """

    headers: Mapping[str, str] = field(default_factory=dict)
    compression: str = "none"

    def clear(self, partitions: DataFrame) -> None:
        """Truncate the given partitions to header-only files in a single write."""
        columns = [name for name in self._columns() if name not in self.partition_by]
        header = {name: F.lit(self.headers.get(name, name)) for name in columns}
        header_rows = (
            partitions.select(*self.partition_by).distinct().withColumns(header)
        )
        writer = self._writer(header_rows).options(
            header=False, partitionOverwriteMode="dynamic"
        )
        writer.partitionBy(*self.partition_by).save(self.path, mode="overwrite")

    def _scan(self) -> DataFrame:
        headers = {name: self.headers.get(name, name) for name in self._columns()}
        schema = StructType(
            [StructField(headers[f.name], f.dataType) for f in self._struct()]
        )
        reader = self.spark.read.schema(schema).options(**CSV_DIALECT)
        # Fail on mismatched headers or malformed rows instead of silently misaligning columns.
        df = reader.csv(self.path, multiLine=True, enforceSchema=False, mode="FAILFAST")
        return df.withColumnsRenamed({header: name for name, header in headers.items()})

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.withColumnsRenamed(self.headers).write.format("csv")
        return writer.options(**CSV_DIALECT, compression=self.compression)


def master_csv_table(spark: SparkSession, folder: str) -> CsvTable:
    """Return a CSV table of the twelve master columns, partitioned by ``edition_year``."""
    schema = f"edition_year int, {string_columns_ddl(*MASTER_COLUMNS)}"
    return CsvTable(spark, folder, schema, ("edition_year",), CSV_HEADERS)


def crawl_master_csv_table(spark: SparkSession, folder: str) -> CsvTable:
    """Return a CSV table of the twelve master columns, partitioned by ``crawl_id``."""
    schema = f"crawl_id bigint, {string_columns_ddl(*MASTER_COLUMNS)}"
    return CsvTable(spark, folder, schema, ("crawl_id",), CSV_HEADERS)


def fact_csv_table(
    spark: SparkSession,
    folder: str,
    with_dataset: bool = False,
    compression: str = "none",
) -> CsvTable:
    """Return a month-partitioned table of the twenty fact columns and optional ``dataset_id``."""
    columns = (*FACT_COLUMNS, "dataset_id") if with_dataset else FACT_COLUMNS
    schema = f"period_year int, period_month int, {string_columns_ddl(*columns)}"
    return CsvTable(spark, folder, schema, PERIOD_KEY, CSV_HEADERS, compression)
