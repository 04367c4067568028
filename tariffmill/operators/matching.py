"""Exact text similarity joins that block on shared substrings to avoid a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmill.functions.text import char_ngrams
from tariffmill.workspace import stage

# Prevents floating-point error from rounding an integer bound up to the next integer.
_FLOAT_TOLERANCE = 1e-9


def join_within_edit_distance(
    left_df: DataFrame,
    left_col: str,
    right_df: DataFrame,
    right_col: str,
    max_distance: int,
) -> DataFrame:
    """Return distinct row pairs at most ``max_distance`` edits apart, with their ``distance``.

    Each right text is split into ``max_distance + 1`` segments. At least one is unaffected by the
    edits and appears in the left text, shifted by at most ``max_distance`` positions (Li et al.,
    2011). Each text therefore needs a fixed number of join keys, regardless of its length.
    """
    n_segments = max_distance + 1
    segment_index = F.col("_piece_no")
    length = F.col("_length")
    start = F.floor(segment_index * length / n_segments).cast("int")
    end = F.floor((segment_index + 1) * length / n_segments).cast("int")

    def explode_segments(df: DataFrame, text_col: str, max_offset: int) -> DataFrame:
        offsets = F.explode(F.sequence(F.lit(-max_offset), F.lit(max_offset)))
        return (
            df.withColumn("_growth", offsets)
            .withColumn("_shift", offsets)
            .withColumn(
                "_piece_no", F.explode(F.sequence(F.lit(0), F.lit(max_distance)))
            )
            .withColumn("_length", F.length(text_col) - F.col("_growth"))
            .filter(
                F.abs("_shift") + F.abs(F.col("_growth") - F.col("_shift"))
                <= max_offset
            )
            .filter((length >= 0) & (start + F.col("_shift") >= 0))
            .withColumn(
                "_piece",
                F.substr(F.col(text_col), start + F.col("_shift") + 1, end - start),
            )
            .drop("_growth", "_shift")
        )

    join_keys = ["_length", "_piece_no", "_piece"]
    return (
        explode_segments(left_df, left_col, max_distance)
        .join(explode_segments(right_df, right_col, 0), join_keys)
        .drop(*join_keys)
        .distinct()
        .withColumn("distance", F.levenshtein(left_col, right_col, max_distance))
        .filter(F.col("distance") >= 0)
    )


def find_similar_texts(
    df: DataFrame, text_col: str, ngram_size: int, threshold: float
) -> DataFrame:
    """Find all text pairs whose n-gram sets have a Jaccard similarity of at least ``threshold``.

    Returns ``<text_col>_a`` and ``<text_col>_b``, in code point order, and their ``similarity``.

    Uses prefix filtering (Xiao et al., 2008): with each text's n-grams sorted by ascending
    frequency, two similar texts must share one of their first few. Only those prefixes are joined,
    so an n-gram common to most texts generates no candidates. Length and positional filters prune
    more pairs in the join, and the remaining candidates are verified in full.
    """
    ngram_sets_df = stage(
        df.select(F.col(text_col).alias("text"))
        .filter(F.length("text") >= ngram_size)
        .distinct()
        .select(F.monotonically_increasing_id().alias("id"), "text")
        .withColumn("grams", char_ngrams(F.col("text"), ngram_size))
    )
    postings_df = ngram_sets_df.select("id", F.explode("grams").alias("gram"))
    frequencies_df = stage(
        postings_df.groupBy("gram").agg(F.count("*").alias("frequency"))
    )

    def ceil_with_tolerance(value: Column) -> Column:
        return F.ceil(value - _FLOAT_TOLERANCE)

    size = F.size("rarest_first")
    prefix = F.slice(
        "rarest_first",
        1,
        (size - ceil_with_tolerance(threshold * size) + 1).cast("int"),
    )
    prefixes_df = stage(
        postings_df.join(frequencies_df, "gram")
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "gram"))).alias(
                "rarest_first"
            )
        )
        .select("id", size.alias("size"), F.posexplode(prefix).alias("place", "entry"))
        .filter(F.col("entry.frequency") > 1)
        .select(
            "entry.gram", "id", "size", (F.col("size") - F.col("place")).alias("rest")
        )
    )

    def add_suffix(side_df: DataFrame, suffix: str, *join_keys: str) -> DataFrame:
        return side_df.withColumnsRenamed(
            {c: f"{c}_{suffix}" for c in side_df.drop(*join_keys).columns}
        )

    def min_overlap(left_size_col: str, right_size_col: str) -> Column:
        return ceil_with_tolerance(
            threshold / (1 + threshold) * (F.col(left_size_col) + F.col(right_size_col))
        )

    # The smaller text of a pair needs more overlap relative to its size, so its prefix is shorter.
    short_prefixes_df = prefixes_df.filter(F.col("rest") >= min_overlap("size", "size"))
    candidates_df = (
        add_suffix(short_prefixes_df, "a", "gram")
        .join(add_suffix(prefixes_df, "b", "gram"), "gram")
        .filter(F.array("size_a", "id_a") < F.array("size_b", "id_b"))
        .filter(F.least("rest_a", "rest_b") >= min_overlap("size_a", "size_b"))
        .select("id_a", "id_b")
        .distinct()
    )
    n_common = F.size(F.array_intersect("grams_a", "grams_b"))
    return (
        candidates_df.join(add_suffix(ngram_sets_df, "a"), "id_a")
        .join(add_suffix(ngram_sets_df, "b"), "id_b")
        .select(
            F.least("text_a", "text_b").alias(f"{text_col}_a"),
            F.greatest("text_a", "text_b").alias(f"{text_col}_b"),
            (n_common / (F.size("grams_a") + F.size("grams_b") - n_common)).alias(
                "similarity"
            ),
        )
        .filter(F.col("similarity") >= threshold)
    )
