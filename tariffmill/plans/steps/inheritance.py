"""Jobs for the individual steps of label inheritance from headers to products."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmill.functions import codes
from tariffmill.operators import hierarchy
from tariffmill.operators.outline import (
    is_deep_chapter,
    is_flat_chapter,
    apply_over_repaired,
)
from tariffmill.plans.outlines import ROW_KEY, outline_repair
from tariffmill.schemas import LEVELS
from tariffmill.sources.inputs import Inputs


def code_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's header lookup key at each level."""
    repaired_df = outline_repair(spark, data_dir)
    key_cols = (
        codes.code_prefix("code", hierarchy.key_length(level)).alias(f"key{level}")
        for level in hierarchy.INHERITED_LEVELS
    )
    return repaired_df.filter("is_leaf").select(*ROW_KEY, "code", *key_cols)


def header_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header's lookup key and the name that matching products inherit."""
    return _load_headers(spark, data_dir).select(
        *ROW_KEY, "depth", "lookup_key", "name"
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the headers whose lookup key is duplicated within the same outline and depth."""
    duplicates_df = _load_headers(spark, data_dir).filter(F.col("n_sharing") > 1)
    return duplicates_df.select(*ROW_KEY, "depth", "lookup_key", "name")


def unique_keys_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the headers with a unique lookup key. All headers with a duplicate key are dropped."""
    unique_df = _load_headers(spark, data_dir).filter(F.col("n_sharing") == 1)
    return unique_df.select(*ROW_KEY, "depth", "lookup_key", "name")


def refine_ambiguous_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the headers whose duplicate key is disambiguated by one more code character."""
    resolved_df = _load_headers(spark, data_dir).filter(
        (F.col("n_sharing") > 1) & F.col("resolved")
    )
    return resolved_df.select(*ROW_KEY, "depth", "retry_key", "name")


def inherit_level0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's level 0 label, taken from the header whose code is its heading."""
    return _select_level(_load_products(spark, data_dir), 0)


def inherit_level0_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flat chapter's level 0 labels, taken from any named header of the heading."""
    return _select_level(_load_products(spark, data_dir, is_flat_chapter()), 0)


def inherit_level1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's level 1 label, matched on 5 code characters (6 in the deep chapter)."""
    return _select_level(_load_products(spark, data_dir), 1)


def inherit_level2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's level 2 label, matched on 6 code characters, falling back to 7."""
    return _select_level(_load_products(spark, data_dir), 2)


def inherit_level3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's level 3 label, matched on 7 code characters, falling back to 8."""
    return _select_level(_load_products(spark, data_dir), 3)


def inherit_level4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's level 4 label, matched on 8 code characters."""
    return _select_level(_load_products(spark, data_dir), 4)


def densify_code_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every prefix in the deep chapter's special range, with its own header if it has one."""
    return apply_over_repaired(
        _rows(spark, data_dir, is_deep_chapter()), hierarchy.range_headers
    )


def range_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each prefix in the special range from the nearest header at or before it."""
    return apply_over_repaired(
        _rows(spark, data_dir, is_deep_chapter()), hierarchy.range_labels
    )


def asof_level4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final level 4 label of each depth-5 product in the special range."""
    deep_products_df = _load_products(spark, data_dir, is_deep_chapter())
    return _select_level(
        deep_products_df.filter(
            hierarchy.is_in_special_range() & (F.col("depth") == 5)
        ),
        4,
    )


def _rows(
    spark: SparkSession, data_dir: str, chapter_filter: Column | None = None
) -> DataFrame:
    outline_df = Inputs(spark, data_dir).outline_rows()
    return outline_df if chapter_filter is None else outline_df.filter(chapter_filter)


def _load_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_over_repaired(_rows(spark, data_dir), hierarchy.header_keys)


def _load_products(
    spark: SparkSession, data_dir: str, chapter_filter: Column | None = None
) -> DataFrame:
    return apply_over_repaired(
        _rows(spark, data_dir, chapter_filter), hierarchy.label_levels
    ).filter("is_leaf")


def _select_level(products_df: DataFrame, level: int) -> DataFrame:
    label = F.col(LEVELS[level])
    is_inherited = label.isNotNull() & (F.col("depth") != level)
    return products_df.select(
        *ROW_KEY, "code", label.alias("label"), is_inherited.alias("is_inherited")
    )
