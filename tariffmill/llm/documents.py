"""The document model shared by all operators: a row with an integer ``doc_id`` and a ``text``.

* Null texts are treated as empty, and texts are never truncated.
* A *word* is a run of characters other than ASCII whitespace.
* Row-wise operators return a result for every row, regardless of its id. Operators that compare
  documents need unique ids, so they first apply :func:`deduplicate_by_id`.
* Empty input produces an empty result with the usual schema.
* Extra columns never affect a result, regardless of their names.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tariffmill.workspace import stage

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet table at ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def tokenize_words(text: Column) -> Column:
    """Split a text into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def stage_without_broadcast(df: DataFrame) -> DataFrame:
    """Stage a DataFrame that grows with the corpus, and hint a sort-merge join regardless of size."""
    return stage(df).hint("merge")


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep one row per id.

    The row with the greatest ``content_col`` is kept, with ties broken by a hash of the row. If
    there are no duplicates, only the ids are shuffled.
    """
    non_null_df = df.filter(F.col(id_col).isNotNull())
    if non_null_df.groupBy(id_col).count().filter(F.col("count") > 1).isEmpty():
        return non_null_df
    row = F.col("row")
    dedup_window = Window.partitionBy(row[id_col]).orderBy(
        row[content_col].desc(), F.md5(F.to_json(row))
    )
    ranked_df = non_null_df.select(F.struct("*").alias("row")).withColumn(
        "rank", F.row_number().over(dedup_window)
    )
    return ranked_df.filter(F.col("rank") == 1).select("row.*")


def select_valid_texts(docs: DataFrame) -> DataFrame:
    """Return non-null ``doc_id`` and sanitized ``text`` columns, deduplicated by id."""
    deduplicated_df = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), "text")
    )
    return deduplicated_df.select("doc_id", sanitize_text().alias("text"))
