"""Export facts as one named CSV file per month, with a manifest for verification.

Spark formats the rows and writes them as part files, regardless of a month's size. The only step
that runs as a single task per month is concatenating those bytes into one file.
"""

import csv
import hashlib
import io
import uuid
from collections.abc import Collection, Iterable, Iterator
from datetime import UTC, datetime
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmill.functions.measures import whole_number
from tariffmill.schemas import CSV_HEADERS, FACT_COLUMNS, PERIOD_KEY
from tariffmill.sinks.folders import Folder
from tariffmill.sinks.published import fact_csv_table
from tariffmill.sinks.tables import Partition
from tariffmill.workspace import qualify_path, create_scratch_dir, stage, staging_scope

# Monthly file name format that recipients expect.
FILE_NAME = "{}_{:02d}_国別_税関別_HS品目別.csv"
MANIFEST_NAME = "manifest.csv"
MANIFEST = pa.schema(
    {
        "period_year": pa.int32(),
        "period_month": pa.int32(),
        "file_name": pa.string(),
        "n_rows": pa.int64(),
        "amount_total": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)


class Delivery:
    """Manages the files and manifest in ``delivery/`` and the archive in ``withdrawn/``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._root = qualify_path(spark, folder)
        self._delivered = Folder(f"{self._root}/delivery")

    def deliver(self, facts: DataFrame, periods: Collection[Partition]) -> DataFrame:
        """Overwrite the files for ``periods`` with ``facts`` and return their manifest entries.

        Each file is read back and validated before it gets its final name. Files for months with
        no facts are withdrawn. The manifest is written last and keeps other months' entries.
        """
        with staging_scope(self._spark):
            pending = Folder(create_scratch_dir(self._spark, self._root))
            entries = self._written(facts, pending)
            withdrawn = Folder(
                f"{self._root}/withdrawn/{datetime.now(UTC):%Y-%m-%d_%H-%M-%S-%f}"
            )
            for period in periods:
                name = FILE_NAME.format(*period)
                if period in entries:
                    pending.move(entries[period]["pending_name"], self._delivered, name)
                elif self._delivered.has(name):
                    self._delivered.move(name, withdrawn, name)
            unchanged = {
                key: entry
                for key, entry in self._manifest().items()
                if key not in periods
            }
            self._save_manifest(unchanged | entries, pending)
        return self._spark.createDataFrame(
            pa.Table.from_pylist(list(entries.values()), MANIFEST)
        )

    def _written(self, facts: DataFrame, pending: Folder) -> dict[Partition, dict]:
        """Stage each month's file, validate its row count and return manifest entries by period."""
        line = F.concat_ws(",", *map(_field, FACT_COLUMNS))
        facts.select(*PERIOD_KEY, line).write.partitionBy(*PERIOD_KEY).text(
            f"{pending.location}/parts"
        )
        expected = stage(facts.groupBy(*PERIOD_KEY).agg(F.count("*").alias("n_facts")))
        files = stage(
            _concat_part_files(
                expected.repartitionByRange(max(expected.count(), 1), *PERIOD_KEY),
                pending,
            )
        )
        amount_total = F.zeroifnull(F.sum(whole_number(F.col("amount"))))
        actual = (
            fact_csv_table(self._spark, f"{pending.location}/whole")
            .read()
            .groupBy(*PERIOD_KEY)
            .agg(F.count("*").alias("n_rows"), amount_total.alias("amount_total"))
        )
        entries = {}
        for stats in files.join(actual, list(PERIOD_KEY), "left").toArrow().to_pylist():
            period = (stats["period_year"], stats["period_month"])
            name = FILE_NAME.format(*period)
            if stats["n_rows"] != stats["n_facts"]:
                raise ValueError(
                    f"{name} has {stats['n_rows']} rows for {stats['n_facts']} facts"
                )
            entries[period] = stats | {"file_name": name}
        return entries

    def _manifest(self) -> dict[Partition, dict]:
        if not self._delivered.has(MANIFEST_NAME):
            return {}
        text = b"".join(self._delivered.chunks(MANIFEST_NAME)).decode()
        entries = csv.DictReader(text.splitlines())
        return {
            tuple(int(entry[column]) for column in PERIOD_KEY): entry
            for entry in entries
        }

    def _save_manifest(self, entries: dict[Partition, dict], pending: Folder) -> None:
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer, MANIFEST.names, extrasaction="ignore", lineterminator="\n"
        )
        writer.writeheader()
        writer.writerows(entries[period] for period in sorted(entries))
        with pending.create(MANIFEST_NAME) as file:
            file.write(buffer.getvalue().encode())
        pending.move(MANIFEST_NAME, self._delivered, MANIFEST_NAME)


def _field(column: str) -> Column:
    text = F.coalesce(column, F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quotes = reduce(or_, map(text.contains, ',"\r\n'))
    return F.when(needs_quotes, quoted).otherwise(text)


def _concat_part_files(months: DataFrame, pending: Folder) -> DataFrame:
    """Concatenate each month's part files and add the result's ``pending_name``, size and checksum.

    Task attempts are idempotent: each writes the same bytes, so completion order does not matter.
    """
    header = ",".join(CSV_HEADERS[column] for column in FACT_COLUMNS).encode() + b"\n"

    def concat_month(year: int, month: int) -> dict:
        subfolder = f"period_year={year}/period_month={month}"
        temp_name = uuid.uuid4().hex
        with pending.create(temp_name) as file:
            file.write(header)
            for part in pending.parts(f"parts/{subfolder}"):
                file.writelines(pending.chunks(part))
        digest, n_bytes = hashlib.sha256(), 0
        for chunk in pending.chunks(temp_name):
            digest.update(chunk)
            n_bytes += len(chunk)
        name = f"whole/{subfolder}/facts.csv"
        pending.move(temp_name, pending, name)
        return {"pending_name": name, "n_bytes": n_bytes, "sha256": digest.hexdigest()}

    def concat_months(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            periods = (batch[column].to_pylist() for column in PERIOD_KEY)
            files = pa.RecordBatch.from_pylist(list(map(concat_month, *periods)))
            names = batch.column_names + files.column_names
            yield pa.record_batch(batch.columns + files.columns, names)

    metadata_ddl = "pending_name string, n_bytes long, sha256 string"
    return months.mapInArrow(concat_months, f"{months.schema.toDDL()}, {metadata_ddl}")
