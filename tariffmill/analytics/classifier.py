"""Predict a product's chapter from its label text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffmill.functions.codes import chapter_of, heading_of, is_ascii_code
from tariffmill.functions.text import char_ngrams, nfkc, strip_indent
from tariffmill.operators.labels import unpivot_level_labels
from tariffmill.schemas import LEVELS
from tariffmill.workspace import stage

# Headings ending in these digits are held out from training and used to measure accuracy.
HELD_OUT_DIGITS = ("0", "5")

NGRAM_SIZE = 3

# An n-gram votes for a chapter only if that chapter has at least this share of its occurrences.
MIN_VOTE_SHARE = 0.1


def predict_chapters(masters: DataFrame, drafts: DataFrame) -> DataFrame:
    """Assign each draft row a ``predicted`` chapter, trained on the stored masters' labels.

    Each character trigram in a row's labels votes for the chapters whose headings contain it. A
    vote is weighted by the square of the chapter's share of the trigram's occurrences, so
    chapter-specific wording dominates. Rows with no votes fall back to the chapter with the most
    headings.
    """
    code = F.col("hs_code")
    is_held_out = is_ascii_code(code) & F.substring(code, 4, 1).isin(*HELD_OUT_DIGITS)
    training = masters.filter(is_ascii_code(code) & ~is_held_out)
    training = training.withColumn("heading", heading_of(code))
    chapter = chapter_of("heading").alias("predicted")

    # Each n-gram has at most one row per chapter, which bounds the window partition size.
    share = F.col("count") / F.sum("count").over(Window.partitionBy("gram"))
    votes = stage(
        _extract_label_ngrams(training, "heading")
        .groupBy("gram", chapter)
        .count()
        .withColumn("share", share)
        .filter(F.col("share") >= MIN_VOTE_SHARE)
        .select(
            "gram", "predicted", F.pow("share", 2).cast("decimal(7,6)").alias("vote")
        )
    )
    largest_chapter = (
        training.groupBy(chapter)
        .agg(F.count_distinct("heading").alias("size"))
        .agg(F.max(F.struct("size", "predicted"))["predicted"])
    )

    drafts = drafts.withColumn("wording", F.unhex(F.md5(F.to_json(F.array(*LEVELS)))))
    predictions = (
        _extract_label_ngrams(drafts, "wording")
        .join(votes, "gram")
        .groupBy("wording", "predicted")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("wording")
        .agg(F.max(F.struct("votes", "predicted"))["predicted"].alias("predicted"))
    )
    return drafts.join(stage(predictions), "wording", "left").select(
        "draft_id",
        "row_no",
        F.when(is_ascii_code(code), chapter_of(code)).alias("chapter"),
        is_held_out.alias("is_test"),
        F.coalesce("predicted", largest_chapter.scalar()).alias("predicted"),
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the fraction of held-out rows whose chapter was predicted correctly."""
    is_correct = (F.col("predicted") == F.col("chapter")).cast("int")
    return predictions.filter("is_test").agg(
        F.count("*").alias("n_test_rows"), F.avg(is_correct).alias("accuracy")
    )


def _extract_label_ngrams(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct character n-grams in the normalised labels of each ``key``."""
    labels = unpivot_level_labels(df, key).select(
        key, strip_indent(F.col("label")).alias("label")
    )
    normalised = labels.distinct().withColumn("label", F.lower(nfkc(F.col("label"))))
    ngram = F.explode(char_ngrams(F.col("label"), NGRAM_SIZE))
    return normalised.select(key, ngram.alias("gram")).distinct()
