"""Compare drafts (edited masters) with the stored masters and prepare them for merging."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmill.functions.codes import chapter_of, is_ascii_code
from tariffmill.joins import join_null_safe
from tariffmill.schemas import LEVELS, MASTER_COLUMNS
from tariffmill.workspace import stage

YEAR_CODE_KEY = ["edition_year", "hs_code"]

# Draft rows with the same year and code are deduplicated by keeping the greatest in this order.
PRECEDENCE_ORDER = ("saved_at", "draft_id", "row_no")

_DETAIL_COLUMNS = tuple(column for column in MASTER_COLUMNS if column != "hs_code")


def find_malformed_rows(drafts: DataFrame) -> DataFrame:
    """Return the draft rows that cannot be merged because their code is not nine ASCII digits."""
    return drafts.filter(~is_ascii_code(F.col("hs_code")))


def get_latest_draft_rows(drafts: DataFrame) -> DataFrame:
    """Return the most recently saved draft row for each year and well-formed code."""
    return (
        drafts.filter(is_ascii_code(F.col("hs_code")))
        .groupBy(*YEAR_CODE_KEY)
        .agg(F.max(F.struct(*PRECEDENCE_ORDER, *_DETAIL_COLUMNS)).alias("winner"))
        .select(*YEAR_CODE_KEY, "winner.*")
    )


def review_drafts(drafts: DataFrame, masters: DataFrame) -> DataFrame:
    """Count the malformed, new, unchanged and changed rows of each draft.

    ``n_absent`` counts the stored codes missing from the draft in the chapters it touches. It is
    the size of those chapters minus the matched codes, which avoids replicating chapters per draft.
    """
    valid_masters = masters.filter(is_ascii_code(F.col("hs_code")))
    stored_rows = valid_masters.select(
        *YEAR_CODE_KEY, *_DETAIL_COLUMNS, F.lit(True).alias("is_same")
    ).distinct()
    stored_codes = stage(
        valid_masters.select(*YEAR_CODE_KEY, F.lit(True).alias("is_stored")).distinct()
    )
    chapter = chapter_of("hs_code").alias("chapter")
    chapter_sizes = stored_codes.groupBy("edition_year", chapter).agg(
        F.count("*").alias("n_codes")
    )

    def sum_or_zero(value: Column | str) -> Column:
        return F.zeroifnull(F.sum(value))

    draft_key = ["draft_id", "edition_year"]
    valid_code = F.when(is_ascii_code(F.col("hs_code")), F.col("hs_code")).alias(
        "hs_code"
    )
    counts_by_code = (
        join_null_safe(
            drafts, stored_rows, _DETAIL_COLUMNS, "left", non_null_keys=YEAR_CODE_KEY
        )
        .groupBy(*draft_key, valid_code)
        .agg(F.count("*").alias("n_rows"), F.count("is_same").alias("n_same"))
    )
    counts_by_chapter = (
        counts_by_code.join(stored_codes, YEAR_CODE_KEY, "left")
        .groupBy(*draft_key, chapter)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_same").alias("n_same"),
            sum_or_zero(F.when(F.col("is_stored"), F.col("n_rows"))).alias("n_known"),
            F.count("is_stored").alias("n_known_codes"),
        )
    )
    is_valid = F.col("chapter").isNotNull()
    return (
        counts_by_chapter.join(chapter_sizes, ["edition_year", "chapter"], "left")
        .groupBy(*draft_key)
        .agg(
            sum_or_zero(F.when(~is_valid, F.col("n_rows"))).alias("n_malformed"),
            sum_or_zero(F.when(is_valid, F.col("n_rows") - F.col("n_known"))).alias(
                "n_new"
            ),
            sum_or_zero("n_same").alias("n_same"),
            sum_or_zero(F.col("n_known") - F.col("n_same")).alias("n_changed"),
            sum_or_zero(F.col("n_codes") - F.col("n_known_codes")).alias("n_absent"),
        )
    )


def build_tree_nodes(drafts: DataFrame) -> DataFrame:
    """Return one row per draft, chapter and label path, with its row, code and child counts."""
    labels = F.array_remove(
        F.array(*(F.coalesce(level, F.lit("")) for level in LEVELS)), ""
    )
    exploded_labels = drafts.withColumn("labels", labels).select(
        "draft_id",
        "chapter_no",
        "hs_code",
        "labels",
        F.posexplode("labels").alias("step", "label"),
    )
    path = F.slice("labels", 1, F.col("step") + 1)
    return exploded_labels.groupBy("draft_id", "chapter_no", path.alias("path")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("hs_code").alias("n_codes"),
        F.count_distinct(F.get("labels", F.col("step") + 1)).alias("n_children"),
    )
