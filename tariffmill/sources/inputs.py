"""Readers for the input tables in a data directory."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmill.schemas import INPUT_SCHEMAS, PERIOD_KEY
from tariffmill.sinks.tables import Partition, partition_filter
from tariffmill.sources.files import (
    read_master_files,
    read_page_files,
    read_response_files,
)
from tariffmill.sources.lists import read_csv_list, read_month_codes_json
from tariffmill.workspace import exists, is_file

# Maximum number of crawl IDs to push down to the page scan. Larger sets use a semi join.
MAX_CRAWL_FILTER_IDS = 10_000


@dataclass(frozen=True)
class Inputs:
    """Reads ``<data_dir>/<table>.parquet``, a file or a folder, with the declared schema.

    Some tables have a fallback source, noted below, that is read when the Parquet table is missing.
    """

    spark: SparkSession
    data_dir: str

    def has(self, table: str) -> bool:
        """Return whether the table exists as Parquet."""
        return exists(self.spark, self._path(table))

    def crawls(self) -> DataFrame:
        """Read the crawler runs, each covering one edition and a range of chapters."""
        return self._parquet("crawls")

    def pages(self) -> DataFrame:
        """Read fetched tariff pages, falling back to the mirrored files in ``tariff_pages/``."""
        if folder := self._second_form("tariff_pages", ""):
            return read_page_files(self.spark, folder)
        return self._parquet("tariff_pages")

    def pages_of(self, crawls: DataFrame) -> DataFrame:
        """Read the :meth:`pages` of the given crawls, pruning the scan where possible."""
        crawl_ids = {
            row[0]
            for row in crawls.select("crawl_id")
            .distinct()
            .take(MAX_CRAWL_FILTER_IDS + 1)
        }
        if len(crawl_ids) > MAX_CRAWL_FILTER_IDS:
            return self.pages().join(crawls, "crawl_id", "left_semi")
        if folder := self._second_form("tariff_pages", ""):
            return read_page_files(self.spark, folder, crawl_ids)
        return self.pages().filter(F.col("crawl_id").isin(crawl_ids))

    def drifted_pages(self) -> DataFrame:
        """Read tariff pages fetched outside any crawl, after the site changed its layout."""
        return self._parquet("drifted_pages")

    def pages_to_parse(self) -> DataFrame:
        """Read :meth:`pages`, repartitioned if needed to use all cores."""
        return repartition_if_needed(self.pages(), "page_id")

    def outline_rows(self) -> DataFrame:
        """Read the table rows of archived pages."""
        return self._parquet("outline_rows")

    def chapters(self) -> DataFrame:
        """Section and chapter labels; or ``chapters.csv``."""
        return self._list("chapters")

    def masters(self, year: int | None = None) -> DataFrame:
        """Read product masters for one or all years, falling back to CSVs in ``hs_masters/``."""
        folder = self._second_form("hs_masters", "")
        masters = (
            read_master_files(self.spark, folder)
            if folder
            else self._parquet("hs_masters")
        )
        return (
            masters if year is None else masters.filter(F.col("edition_year") == year)
        )

    def drafts(self) -> DataFrame:
        """Read edited masters submitted for audit and merging."""
        return self._parquet("master_drafts")

    def catalog(self) -> DataFrame:
        """The statistics datasets by category and year; or ``dataset_catalog.csv``."""
        return self._list("dataset_catalog")

    def month_codes(self) -> DataFrame:
        """Each month's two measure codes; or ``month_codes.json``."""
        if path := self._second_form("month_codes", ".json"):
            return read_month_codes_json(self.spark, path)
        return self._parquet("month_codes")

    def countries(self) -> DataFrame:
        """The region of each destination; or ``countries.csv``."""
        return self._list("countries")

    def responses(self, periods: Collection[Partition] | None = None) -> DataFrame:
        """Read API responses for all or the given months, falling back to ``stat_responses/``."""
        if folder := self._second_form("stat_responses", ""):
            return read_response_files(self.spark, folder, periods)
        responses = self._parquet("stat_responses")
        return (
            responses
            if periods is None
            else responses.filter(partition_filter(PERIOD_KEY, periods))
        )

    def responses_to_parse(self) -> DataFrame:
        """Read :meth:`responses`, repartitioned if needed to use all cores."""
        return repartition_if_needed(self.responses(), "response_id")

    def observations(self) -> DataFrame:
        """Read the long-format statistics as first published."""
        return self._parquet("observations")

    def revisions(self) -> DataFrame:
        """Read later pulls of the statistics, each a full snapshot of one dataset and month."""
        return self._parquet("observation_revisions")

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet table as a streaming file source."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = self._path(table)
        # Streaming sources require a directory or a glob, so wrap a single file name in a glob.
        return reader.parquet(
            self._path(f"{{{table}}}") if is_file(self.spark, path) else path
        )

    def _path(self, table: str, suffix: str = ".parquet") -> str:
        return f"{self.data_dir.rstrip('/')}/{table}{suffix}"

    def _parquet(self, table: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[table]).parquet(self._path(table))

    def _list(self, table: str) -> DataFrame:
        if path := self._second_form(table, ".csv"):
            return read_csv_list(self.spark, path, INPUT_SCHEMAS[table])
        return self._parquet(table)

    def _second_form(self, table: str, suffix: str) -> str | None:
        path = self._path(table, suffix)
        return path if not self.has(table) and exists(self.spark, path) else None


def repartition_if_needed(scan: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by a unique ``key`` if it has fewer splits than there are cores.

    A few highly compressed files can still be expensive to parse. Large tables are left unchanged.
    """
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan
        if scan.rdd.getNumPartitions() >= n_cores
        else scan.repartition(n_cores, key)
    )
