"""Repair audit findings in drafts where the correct value can be inferred from the draft itself.

Codes are repaired first, then indent marks, then level gaps, each using the previous step's output.
The repair is idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmill.functions.codes import CODE_LENGTH, code_prefix, is_ascii_code
from tariffmill.functions.text import INDENT, WHITE_SPACE, is_full_match, nfkc
from tariffmill.operators.audit import gap_checks
from tariffmill.operators.bloom import bloom_might_contain
from tariffmill.operators.hierarchy import HEADING_LENGTH
from tariffmill.schemas import LEVELS
from tariffmill.workspace import stage

REPAIRABLE_COLUMNS = ("hs_code", *LEVELS)

# Leading characters that editors leave in labels: indent marks, minus signs, hyphens, whitespace.
_LEADING_INDENT_PATTERN = rf"\A[{INDENT}−\-{WHITE_SPACE}]*"
_ROW_KEY = ["draft_id", "row_no"]
_BRANCH_KEY = ["draft_id", "level", "prefix"]


def repair_drafts(drafts_df: DataFrame) -> DataFrame:
    """Repair the drafts' cells and add a ``repairs`` array listing each row's changes.

    Each entry holds the ``column_name`` with its ``original`` and ``mended`` values.
    """
    reindented_labels = {
        level: _reindent_label(F.col(level), k)
        for k, level in enumerate(LEVELS[1:], start=1)
    }
    original_values = F.struct(*REPAIRABLE_COLUMNS)
    df = drafts_df.withColumns(
        {"_before": original_values, "_code": nfkc(F.col("hs_code"))}
    )
    df = _fill_level_gaps(
        stage(df.withColumns({"hs_code": _repair_code(), **reindented_labels}))
    )

    def build_repair_entry(col_name: str) -> Column:
        original = F.col("_before")[col_name]
        repaired = F.col(col_name)
        fields = (F.lit(col_name).alias("column_name"), original.alias("original"))
        return F.when(
            ~repaired.eqNullSafe(original), F.struct(*fields, repaired.alias("mended"))
        )

    repairs = F.array_compact(F.array(*map(build_repair_entry, REPAIRABLE_COLUMNS)))
    return df.select(*drafts_df.columns, repairs.alias("repairs"))


def _repair_code() -> Column:
    """Strip dots and whitespace from the code and restore a leading zero lost in a spreadsheet."""
    digits = F.regexp_replace("_code", rf"[.{WHITE_SPACE}]", "")
    matches_chapter = F.col("chapter_no") == F.format_string(
        "第%s類", code_prefix(digits, 1)
    )
    is_missing_zero = (
        is_full_match(digits, f"[0-9]{{{CODE_LENGTH - 1}}}") & matches_chapter
    )
    return (
        F.when(is_ascii_code(digits), digits)
        .when(is_missing_zero, F.concat(F.lit("0"), digits))
        .otherwise(F.col("hs_code"))
    )


def _reindent_label(label: Column, depth: int) -> Column:
    return F.when(label == "", label).otherwise(
        F.regexp_replace(label, _LEADING_INDENT_PATTERN, INDENT * depth)
    )


def _fill_level_gaps(df: DataFrame) -> DataFrame:
    """Fill each level gap with the majority label among the draft's codes with the same prefix.

    Bloom filters applied at scan time keep unneeded labels and gap-free rows out of the shuffle.
    """

    def unpivot_levels(level_cols: list[Column | str], value_col: str) -> DataFrame:
        exploded_levels = F.posexplode(F.array(*level_cols)).alias("level", value_col)
        prefix = F.left("hs_code", F.col("level") + HEADING_LENGTH)
        valid_codes_df = df.filter(is_ascii_code(F.col("hs_code")))
        return valid_codes_df.select(*_ROW_KEY, "hs_code", exploded_levels).withColumn(
            "prefix", prefix
        )

    gaps_df = unpivot_levels([check.fails for check in gap_checks()], "is_gap").filter(
        "is_gap"
    )
    gaps_df = stage(gaps_df.select(*_BRANCH_KEY, "row_no"))
    labels_df = unpivot_levels(list(LEVELS[:-1]), "label").filter(F.col("label") != "")
    majority_labels_df = (
        labels_df.filter(_might_match_gap(gaps_df, _BRANCH_KEY))
        .groupBy(*_BRANCH_KEY, "label")
        .count()
        .groupBy(_BRANCH_KEY)
        .agg(
            F.when(
                2 * F.max("count") > F.sum("count"), F.max_by("label", "count")
            ).alias("label")
        )
    )
    fill_values_df = (
        gaps_df.join(stage(majority_labels_df.dropna()), _BRANCH_KEY)
        .groupBy(_ROW_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("level", "label"))).alias(
                "_fills"
            )
        )
    )
    filled_cols = {
        level: F.coalesce(level, F.try_element_at("_fills", F.lit(k)))
        for k, level in enumerate(LEVELS[:-1])
    }
    may_have_gap = _might_match_gap(gaps_df, _ROW_KEY)
    filled_df = (
        df.filter(may_have_gap)
        .join(fill_values_df, _ROW_KEY, "left")
        .withColumns(filled_cols)
    )
    return df.filter(~may_have_gap).unionByName(filled_df.drop("_fills"))


def _might_match_gap(gaps_df: DataFrame, keys: list[str]) -> Column:
    """Test ``keys`` against a Bloom filter of the gaps. May give false positives, never null."""
    key_hash = F.xxhash64(*keys)
    return bloom_might_contain(key_hash, gaps_df.select(key_hash))
