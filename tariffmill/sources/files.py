"""Read directories of raw files as DataFrames, extracting metadata from the file paths."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmill.schemas import CSV_HEADERS, MASTER_COLUMNS, string_columns_ddl
from tariffmill.workspace import glob_paths, qualify_path

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_page_files(
    spark: SparkSession, folder: str, crawl_ids: Collection[int] | None = None
) -> DataFrame:
    """Read ``<crawl_id>/<host>/<path>`` as that crawl's fetch of ``https://<host>/<path>``.

    If ``crawl_ids`` is given, file listing is limited to those crawls.
    """
    pattern = r"\A([0-9]+)/(.+)"
    paths = (
        [folder]
        if crawl_ids is None
        else _filter_numbered_folders(glob_paths(spark, folder, ["*"]), crawl_ids)
    )
    return _read_binary_files(spark, folder, paths, pattern).select(
        F.xxhash64("name").alias("page_id"),
        _extract_path_group(pattern, 1).try_cast("bigint").alias("crawl_id"),
        F.concat(F.lit("https://"), _extract_path_group(pattern, 2)).alias("url"),
        F.col("modificationTime").alias("fetched_at"),
        "content",
    )


def read_response_files(
    spark: SparkSession, folder: str, periods: Collection[tuple[int, ...]] | None = None
) -> DataFrame:
    """Read ``<dataset_id>/<year>/<month>/<pull_no>/<start_position>.csv`` as a UTF-8 response.

    If ``periods`` is given as (year, month) pairs, file listing is limited to those months.
    """
    globs = {
        f"*/{year}/{month:0{width}}"
        for year, month in periods or ()
        for width in (1, 2)
    }
    paths = [folder] if periods is None else glob_paths(spark, folder, globs)
    pattern = r"\A([^/]+)/([0-9]{4})/(0?[1-9]|1[0-2])/([0-9]+)/([0-9]+)\.csv\z"
    return _read_binary_files(spark, folder, paths, pattern).select(
        F.xxhash64("name").alias("response_id"),
        _extract_path_group(pattern, 1).alias("dataset_id"),
        _extract_path_group(pattern, 2).try_cast("int").alias("period_year"),
        _extract_path_group(pattern, 3).try_cast("int").alias("period_month"),
        _extract_path_group(pattern, 4).try_cast("int").alias("pull_no"),
        _extract_path_group(pattern, 5).try_cast("bigint").alias("start_position"),
        F.col("modificationTime").alias("fetched_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )


def read_master_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV masters with Japanese headers, taking the edition year from each file's path.

    Paths must match the published layout, ``edition_year=<year>/<any name>.csv``, or
    ``<any name>_<year>.csv``. Mismatched headers or malformed rows raise an error.
    """
    reader = spark.read.schema(
        string_columns_ddl(*(CSV_HEADERS[name] for name in MASTER_COLUMNS))
    )
    reader.options(
        header=True, enforceSchema=False, mode="FAILFAST", multiLine=True, escape='"'
    )
    df = reader.csv(folder, recursiveFileLookup=True, pathGlobFilter="*.csv")
    pattern = r"(?<=/edition_year=)[0-9]+(?=/[^/]+\z)|(?<=_)[0-9]{4}(?=\.csv\z)"
    year = F.regexp_extract("_metadata.file_path", pattern, 0).try_cast("int")
    return (
        df.filter(year.isNotNull())
        .select(year, "*")
        .toDF("edition_year", *MASTER_COLUMNS)
    )


def _filter_numbered_folders(
    folders: Iterable[str], numbers: Collection[int]
) -> list[str]:
    names = {folder: folder.rpartition("/")[2] for folder in folders}
    return [
        folder
        for folder, name in names.items()
        if name.isdecimal() and int(name) in numbers
    ]


def _read_binary_files(
    spark: SparkSession, folder: str, paths: list[str], pattern: str
) -> DataFrame:
    """Read files under ``paths`` whose ``name``, relative to ``folder``, matches ``pattern``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = (
        reader.load(paths)
        if paths
        else spark.createDataFrame([], _FILE_SCHEMA).limit(0)
    )
    relative_path = F.substr(F.col("path"), F.lit(len(qualify_path(spark, folder)) + 2))
    return files.withColumn("name", relative_path).filter(F.col("name").rlike(pattern))


def _extract_path_group(pattern: str, group: int) -> Column:
    return F.regexp_extract("name", pattern, group)
