"""Line-level deduplication using sorted hashes, producing one keep bitmap per document.

Only hashes and positions are shuffled to build the bitmaps, and all steps are built-in DataFrame
operations. A bitmap is a sorted array of ``(word, bits)``: bit ``i`` of word ``w`` is set if line
``64 * w + i`` is kept. Words with no dropped lines are omitted, so most bitmaps are empty.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffmill.functions.arrays import let
from tariffmill.llm.documents import WHITE_SPACE, select_valid_texts, deduplicate_by_id
from tariffmill.workspace import stage

ALPHABET = "abcdefghijklmnopqrstuvwxyz"
ALL_KEPT_MASK = -1
BITMAP_SCHEMA = "array<struct<word: int, bits: long>>"


def build_keep_bitmaps(
    docs: DataFrame, *, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and ``keep_bitmap`` for each document.

    Texts are split on line feeds. The deduplication key is the line with ASCII whitespace trimmed
    and A-Z lowercased. If a key appears in at least ``min_documents`` documents, all of its lines
    are dropped. With ``keep_first``, the first occurrence by document id and position is kept.

    Blank lines are always kept, and null or empty text counts as one blank line. Rows with a null
    id are dropped, and rows with the same id count as one document. Long texts are not truncated,
    other columns are ignored, and empty input returns no rows.
    """
    texts_df = select_valid_texts(docs)
    lines_df = texts_df.select(
        "doc_id", F.posexplode(_split_lines(F.col("text"))).alias("position", "line")
    )
    hashed_df = stage(
        lines_df.select(
            _hash_line_key(F.col("line")).alias("hash"), "doc_id", "position"
        )
    )
    non_blank_df = hashed_df.filter(F.col("hash").isNotNull())

    line_id = F.struct("doc_id", "position")
    doc_frequency_df = (
        _keep_first_occurrences(non_blank_df)
        .groupBy("hash")
        .agg(F.count("*").alias("n_documents"), F.min(line_id).alias("first"))
    )
    frequent_hashes_df = stage(
        doc_frequency_df.filter(F.col("n_documents") >= min_documents)
    )
    dropped_df = non_blank_df.join(frequent_hashes_df, "hash")
    if keep_first:
        dropped_df = dropped_df.filter(line_id != F.col("first"))

    line_counts_df = hashed_df.groupBy("doc_id").agg(F.count("*").alias("n_lines"))
    return line_counts_df.join(_aggregate_bitmaps(dropped_df), "doc_id", "left").select(
        "doc_id",
        "n_lines",
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        F.coalesce("keep_bitmap", F.array().cast(BITMAP_SCHEMA)).alias("keep_bitmap"),
    )


def filter_lines_by_bitmap(text: Column, bitmap: Column) -> Column:
    """Return the lines of ``text`` that ``bitmap`` keeps, joined by line feeds."""

    def pad_missing_words(entry: Column, index: Column) -> Column:
        n_missing = entry["word"] - F.coalesce(
            F.get(bitmap, index - 1)["word"] + 1, F.lit(0)
        )
        return F.array_append(
            F.array_repeat(F.lit(ALL_KEPT_MASK).cast("long"), n_missing), entry["bits"]
        )

    def filter_lines(words: Column) -> Column:
        def is_kept(_: Column, position: Column) -> Column:
            bits = F.coalesce(
                F.get(words, F.shiftright(position, 6)), F.lit(ALL_KEPT_MASK)
            )
            return F.getbit(bits, position % 64) == 1

        return F.array_join(F.filter(_split_lines(text), is_kept), "\n")

    dense_bitmap = F.flatten(F.transform(bitmap, pad_missing_words))
    return F.when(F.size(bitmap) > 0, let(dense_bitmap, filter_lines)).otherwise(text)


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove the dropped lines from each document. Other columns and null texts are unchanged."""
    rows_df = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    joined_df = rows_df.join(bitmaps.select("doc_id", "keep_bitmap"), "doc_id", "left")
    filtered_text = filter_lines_by_bitmap(F.col("row.text"), F.col("keep_bitmap"))
    return joined_df.select(
        F.inline(F.array(F.col("row").withField("text", filtered_text)))
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _hash_line_key(line: Column) -> Column:
    """Return the 128-bit hash of a line's deduplication key, or null for a blank line."""
    trimmed = F.btrim(line, F.lit(WHITE_SPACE))
    is_ascii = F.octet_length(line) == F.length(line)
    key = F.when(is_ascii, F.lower(trimmed)).otherwise(
        F.translate(trimmed, ALPHABET.upper(), ALPHABET)
    )
    return F.when(trimmed != "", F.unhex(F.md5(key)))


def _keep_first_occurrences(hashed_df: DataFrame) -> DataFrame:
    """Keep the first occurrence of each hash per document, in one pass over the sorted hashes.

    Range partitioning on both hash and document avoids skew by spreading very common lines across
    many tasks.
    """
    sorted_df = hashed_df.repartitionByRange("hash", "doc_id").sortWithinPartitions(
        "hash", "doc_id", "position"
    )
    occurrence_window = Window.partitionBy("hash", "doc_id").orderBy("position")
    numbered_df = sorted_df.withColumn(
        "occurrence", F.row_number().over(occurrence_window)
    )
    return numbered_df.filter(F.col("occurrence") == 1)


def _aggregate_bitmaps(dropped_df: DataFrame) -> DataFrame:
    drop_masks_df = dropped_df.groupBy(
        "doc_id", F.shiftright("position", 6).alias("word")
    ).agg(F.bit_or(F.expr("shiftleft(1L, position % 64)")).alias("gone"))
    entry = F.struct("word", F.bitwise_not("gone").alias("bits"))
    return drop_masks_df.groupBy("doc_id").agg(
        F.sum(F.bit_count("gone")).alias("n_dropped"),
        F.sort_array(F.collect_list(entry)).alias("keep_bitmap"),
    )
