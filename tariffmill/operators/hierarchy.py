"""Derive each product's six level labels from the headers that share its code prefix.

A header of depth ``k`` labels the products in its outline that share its first ``k + 4`` code
characters, regardless of row order. Headers with the same prefix are ambiguous: some levels then
retry with one more character, and the level stays null if there is still no unique match. The
lookup therefore never duplicates a product row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffmill.functions.codes import code_prefix
from tariffmill.functions.text import is_full_match
from tariffmill.operators.groups import Groups
from tariffmill.operators.outline import CellAccessor, is_deep_chapter, is_flat_chapter
from tariffmill.schemas import LEVELS

HEADING_LENGTH = 4
# Prefix lengths used to look up each level's header, in the order they are tried.
KEY_LENGTHS = {0: (4,), 1: (5, 6), 2: (6, 7), 3: (7, 8), 4: (8,)}
INHERITED_LEVELS = range(len(KEY_LENGTHS))

# Range of eight-digit prefixes in the deep chapter where one depth-4 header spans several prefixes.
SPECIAL_RANGE_START = 72149000
SPECIAL_RANGE_END = 72150000


def key_length(level: int) -> int:
    """Return the length of the code prefix a header at this level shares with its products."""
    return HEADING_LENGTH + level


def retries_longer_prefix(level: Column) -> Column:
    """Check whether ambiguous headers at this level are retried with one more character."""
    return level.isin(2, 3) | (is_deep_chapter() & (level == 1))


def is_candidate_header(
    level: int, prefix_length: int, cell: CellAccessor = F.col
) -> Column:
    """Check whether a repaired row is a candidate header for this level and prefix length."""
    if level == 0:
        # Outside the flat chapter, level 0 only comes from a header whose full code is the heading.
        is_eligible = F.when(is_flat_chapter(), cell("name") != "").otherwise(
            F.length(cell("code")) <= prefix_length
        )
    elif prefix_length == key_length(level):
        is_eligible = ~is_flat_chapter()
    else:
        is_eligible = ~is_flat_chapter() & retries_longer_prefix(F.lit(level))
    return (cell("depth") == level) & ~cell("is_leaf") & is_eligible


def own_level_columns(cell: CellAccessor = F.col) -> dict[str, Column]:
    """Return level columns with only the row's own name set at its depth, keeping indent marks."""
    depth, name = cell("depth"), cell("name")
    return {level: F.when(depth == k, name) for k, level in enumerate(LEVELS)}


def label_levels(repaired: DataFrame, outlines: Groups) -> DataFrame:
    """Add ``level0`` to ``level5`` to repaired outline rows. A row's own name takes precedence.

    Products are matched to headers by aggregating over their common prefixes. For outlines that fit
    in one task, these are windows that reuse the repair's partitioning, with no join or shuffle.
    """
    prefix_lengths = range(key_length(0), key_length(4) + 1)
    prefix_cols = {
        f"_prefix{length}": code_prefix("code", length) for length in prefix_lengths
    }
    subgroup_keys = {
        length: tuple(prefix_cols)[: index + 1]
        for index, length in enumerate(prefix_lengths)
    }
    aggregates = {subgroup_keys[length]: {} for length in reversed(prefix_lengths)}

    def lookup_unique_header(level: int, length: int) -> Column:
        is_candidate = is_candidate_header(level, length)
        count_col = f"_count{level}_{length}"
        name_col = f"_name{level}_{length}"
        aggregates[subgroup_keys[length]] |= {
            count_col: F.count_if(is_candidate),
            name_col: F.max(F.when(is_candidate, F.col("name"))),
        }
        return F.when(F.col(count_col) == 1, F.col(name_col))

    inherited_labels = {
        level: F.coalesce(
            *(lookup_unique_header(level, length) for length in lookup_lengths)
        )
        for level, lookup_lengths in KEY_LENGTHS.items()
    }
    df = outlines.with_aggregates(repaired.withColumns(prefix_cols), aggregates)

    # The collected set is bounded: at most one entry per prefix in the range.
    range_entry = F.struct(_range_key().alias("key"), inherited_labels[4].alias("name"))
    has_range_header = _range_key().isNotNull() & inherited_labels[4].isNotNull()
    df = outlines.with_aggregates(
        df, {(): {"_range": F.collect_set(F.when(has_range_header, range_entry))}}
    )
    nearest_header = F.array_max(
        F.filter("_range", lambda header: header["key"] <= _range_key())
    )
    inherited_labels[4] = F.coalesce(
        inherited_labels[4], F.when(F.col("depth") == 5, nearest_header["name"])
    )

    level_cols = own_level_columns()
    for level, label in inherited_labels.items():
        level_cols[LEVELS[level]] = F.coalesce(level_cols[LEVELS[level]], label)
    return df.select(
        *repaired.columns, *(label.alias(name) for name, label in level_cols.items())
    )


def products(repaired: DataFrame, outlines: Groups) -> DataFrame:
    """Return the leaf rows of repaired outlines, with ``hs_code`` and the six level columns."""
    return (
        label_levels(repaired, outlines)
        .filter("is_leaf")
        .withColumnRenamed("code", "hs_code")
    )


def header_keys(repaired: DataFrame, outlines: Groups) -> DataFrame:
    """Return the headers that products look up, with their lookup keys and duplicate counts.

    Adds ``lookup_key``, ``n_sharing`` (the number of headers with that key in the same outline and
    depth), the longer ``retry_key`` for levels that have one, and ``resolved`` (whether the retry
    key is unique). The flat chapter is excluded because it only looks up headings.
    """
    code, depth = F.col("code"), F.col("depth")
    prefix_length = depth + HEADING_LENGTH
    headers_df = repaired.filter(
        ~F.col("is_leaf") & ~is_flat_chapter() & depth.isin(*INHERITED_LEVELS)
    )
    keyed_df = headers_df.withColumns(
        {
            "lookup_key": F.when(depth == 0, code).otherwise(
                F.left(code, prefix_length)
            ),
            "retry_key": F.left(code, prefix_length + 1),
        }
    )
    counted_df = outlines.with_aggregates(
        keyed_df,
        {
            ("depth", "lookup_key"): {"n_sharing": F.count("*")},
            ("depth", "retry_key"): {"n_retrying": F.count("*")},
        },
    )
    return counted_df.withColumns(
        {
            "retry_key": F.when(retries_longer_prefix(depth), F.col("retry_key")),
            "resolved": retries_longer_prefix(depth) & (F.col("n_retrying") == 1),
        }
    ).drop("n_retrying")


def range_headers(repaired: DataFrame, outlines: Groups) -> DataFrame:
    """Return every special-range ``prefix`` per deep outline, with its ``header`` or null."""
    prefix = F.when(~F.col("is_leaf") & (F.col("depth") == 4), _range_key())
    map_entry = F.when(F.col("prefix").isNotNull(), F.struct("prefix", "header"))
    headers_df = (
        repaired.filter(is_deep_chapter())
        .groupBy(*outlines.keys, prefix.alias("prefix"))
        .agg(F.when(F.count("*") == 1, F.max("name")).alias("header"))
        .groupBy(*outlines.keys)
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("headers"))
    )
    all_prefixes = F.explode(
        F.sequence(F.lit(SPECIAL_RANGE_START), F.lit(SPECIAL_RANGE_END))
    )
    header = F.try_element_at("headers", "prefix").alias("header")
    return headers_df.withColumn("prefix", all_prefixes).select(
        *outlines.keys, "prefix", header
    )


def range_labels(repaired: DataFrame, outlines: Groups) -> DataFrame:
    """Return :func:`range_headers` plus the ``label`` a depth-5 product inherits at each prefix."""
    window = Window.partitionBy(*outlines.keys).orderBy("prefix")
    label = F.last("header", ignorenulls=True).over(window)
    return range_headers(repaired, outlines).withColumn("label", label)


def is_in_special_range(cell: CellAccessor = F.col) -> Column:
    """Check whether a repaired row's code is in the deep chapter's special range."""
    prefix = code_prefix(cell("code"), key_length(4))
    is_numeric = is_full_match(prefix, "[0-9]{8}")
    return (
        is_deep_chapter()
        & is_numeric
        & prefix.between(str(SPECIAL_RANGE_START), str(SPECIAL_RANGE_END))
    )


def _range_key() -> Column:
    return F.when(
        is_in_special_range(), code_prefix("code", key_length(4)).try_cast("int")
    )
