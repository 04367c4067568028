"""Jobs that repair archived outlines, apply label inheritance and validate both steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmill.operators import hierarchy, tree
from tariffmill.operators.outline import (
    apply_over_outlines,
    apply_over_repaired,
    repair,
)
from tariffmill.schemas import LEVELS
from tariffmill.sources.inputs import Inputs

ROW_KEY = ("outline_id", "row_no")


def outline_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each outline's blank names and codes from neighbouring rows."""
    repaired_df = apply_over_outlines(Inputs(spark, data_dir).outline_rows(), repair)
    return repaired_df.select(
        *ROW_KEY, "major", "minor", "name", "depth", "code", "is_leaf"
    )


def hierarchy_inherit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product in an outline with its code and the labels of its six levels."""
    products_df = apply_over_repaired(
        Inputs(spark, data_dir).outline_rows(), hierarchy.products
    )
    return products_df.select(*ROW_KEY, "hs_code", *LEVELS, "unit2")


def ambiguous_header_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List headers with a duplicate lookup key (code prefix), which can leave a level null."""
    headers_df = apply_over_repaired(
        Inputs(spark, data_dir).outline_rows(), hierarchy.header_keys
    )
    return headers_df.filter(F.col("n_sharing") > 1).select(
        *ROW_KEY, "depth", "name", "lookup_key", "n_sharing", "retry_key", "resolved"
    )


def outline_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each outline row's parent, path and product count from the indentation."""
    return apply_over_outlines(
        Inputs(spark, data_dir).outline_rows(), tree.indentation_tree
    )


def inheritance_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between labels inherited by code prefix and by page indentation."""
    return apply_over_repaired(
        Inputs(spark, data_dir).outline_rows(), tree.disagreements
    )
