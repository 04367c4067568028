"""Search and compare product labels, ignoring case and character width."""

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffmill.functions.text import nfkc, strip_indent, without_white_space
from tariffmill.operators.matching import find_similar_texts
from tariffmill.schemas import LEVELS
from tariffmill.workspace import stage


def unpivot_level_labels(masters_df: DataFrame, *keys: str) -> DataFrame:
    """Unpivot the non-null level columns into rows of ``keys``, ``level_no`` and ``label``."""
    labels_df = masters_df.select(
        *keys, F.posexplode(F.array(*LEVELS)).alias("level_no", "label")
    )
    return labels_df.filter(F.col("label").isNotNull())


def search(masters_df: DataFrame, term: str) -> DataFrame:
    """Return the years and codes with ``term`` in a label, and the lowest matching ``level_no``."""
    labels_df = unpivot_level_labels(
        masters_df.filter(F.col("hs_code").isNotNull()), "edition_year", "hs_code"
    )
    normalized_term = F.lower(F.lit(unicodedata.normalize("NFKC", term)))
    matched_df = (
        labels_df.select("label")
        .distinct()
        .filter(F.lower(nfkc(F.col("label"))).contains(normalized_term))
    )
    return (
        labels_df.join(stage(matched_df), "label", "left_semi")
        .groupBy("edition_year", "hs_code")
        .agg(F.min("level_no").alias("level_no"))
    )


def near_duplicates(masters_df: DataFrame, threshold: float) -> DataFrame:
    """Return label pairs whose character-trigram Jaccard similarity is at least ``threshold``."""
    labels_df = (
        unpivot_level_labels(masters_df)
        .select(strip_indent(F.col("label")).alias("label"))
        .distinct()
    )
    normalized_label = without_white_space(F.lower(nfkc(F.col("label"))))
    return find_similar_texts(
        labels_df.select(normalized_label.alias("label")), "label", 3, threshold
    )
