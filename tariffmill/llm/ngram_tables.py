"""A stupid-backoff model stored as a table that can be saved, queried and joined to any corpus.

Each n-gram has a ``gain``: the log score of its last word minus that word's log score under the
(n-1)-gram suffix. A word's gains sum to the score of its longest known n-gram, so scoring a
document only requires joining its exploded n-grams to the table and summing.

Storing one row per n-gram takes several times the space of the text. To score a corpus once without
persisting the counts, use :mod:`backoff`, which performs the same join on packed rows.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmill.llm.documents import (
    select_valid_texts,
    stage_without_broadcast,
    tokenize_words,
)


def build_count_table(docs: DataFrame, *, order: int = 3) -> DataFrame:
    """Count n-grams of up to ``order`` words, as ``gram`` (a hash), ``n``, ``count`` and ``gain``.

    Counting is case-insensitive. Null texts and empty input produce no rows. Rows with a null id
    are dropped, and the rest are deduplicated by id.
    """
    words, n = F.col("words"), F.col("n")
    key_parts = {
        "prefix": F.slice(words, 1, n - 1),
        "suffix": F.slice(words, 2, n),
        "gram": words,
    }
    hashes = (F.xxhash64(part).alias(name) for name, part in key_parts.items())
    counts = stage_without_broadcast(
        _explode_ngrams(_tokenize_docs(docs), order).groupBy("n", *hashes).count()
    )

    def join_lower_order(df: DataFrame, join_key: str, value_col: str) -> DataFrame:
        lookup = df.select(
            F.col("gram").alias(join_key),
            F.col(value_col).alias(f"{join_key}_{value_col}"),
        )
        return (
            df.filter(n > 1).join(lookup, join_key).unionByName(df.filter(n == 1), True)
        )

    n_words = _total_word_count(counts)
    ratio = F.coalesce(
        F.col("count") / F.col("prefix_count"), (F.col("count") + 1) / (n_words + 1)
    )
    scored = join_lower_order(counts, "prefix", "count").withColumn(
        "score", F.log(ratio)
    )
    gain = F.col("score") - F.coalesce("suffix_score", F.lit(-math.log(n_words + 1)))
    with_suffix_scores = join_lower_order(
        stage_without_broadcast(scored), "suffix", "score"
    )
    return with_suffix_scores.select("gram", "n", "count", gain.alias("gain"))


def score_with_count_table(
    docs: DataFrame, table: DataFrame, *, order: int = 3, backoff: float = 0.4
) -> DataFrame:
    """Compute each document's ``n_words``, ``log_score`` and ``perplexity`` from a count table.

    ``table`` is the output of :func:`build_count_table`. Scores and edge-case handling match
    :func:`~tariffmill.llm.backoff.compute_backoff_scores` when it is given a training corpus.
    """
    tokenized = _tokenize_docs(docs)
    n_words = F.col("n_words")
    backoff_correction = F.when(F.col("n") > 1, -math.log(backoff)).otherwise(0)
    gains = (
        _explode_ngrams(tokenized, order)
        .select("doc_id", F.xxhash64("words").alias("gram"))
        .join(table.hint("merge"), "gram")
        .groupBy("doc_id")
        .agg(F.sum(F.col("gain") + backoff_correction).alias("gain"))
    )
    n_backoffs = sum(
        (F.greatest(n_words - n, F.lit(0)) for n in range(1, order)), F.lit(0)
    )
    oov_baseline = n_backoffs * math.log(backoff) - n_words * math.log(
        _total_word_count(table) + 1
    )
    log_score = (oov_baseline + F.zeroifnull("gain")).alias("log_score")
    word_counts = tokenized.select(
        "doc_id", F.size("words").cast("long").alias("n_words")
    )
    scored = word_counts.join(gains, "doc_id", "left").select(
        "doc_id", n_words, log_score
    )
    return scored.withColumn("perplexity", F.exp(-F.try_divide("log_score", n_words)))


def _tokenize_docs(docs: DataFrame) -> DataFrame:
    return select_valid_texts(docs).select(
        "doc_id", tokenize_words(F.lower("text")).alias("words")
    )


def _explode_ngrams(tokenized: DataFrame, order: int) -> DataFrame:
    """Return one row per n-gram occurrence, with its ``words`` and length ``n``."""

    def longest_ngram_at(_: Column, index: Column) -> Column:
        return F.slice("words", index + 1, order)

    windows = tokenized.select(
        "doc_id", F.explode(F.transform("words", longest_ngram_at)).alias("words")
    )
    with_lengths = windows.withColumn(
        "n", F.explode(F.sequence(F.lit(1), F.size("words")))
    )
    return with_lengths.withColumn("words", F.slice("words", 1, "n"))


def _total_word_count(counts: DataFrame) -> int:
    return counts.filter(F.col("n") == 1).agg(F.sum("count")).first()[0] or 0
