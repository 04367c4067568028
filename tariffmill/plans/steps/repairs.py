"""Steps that clean outline rows and fill in missing values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmill.functions import text
from tariffmill.operators import outline
from tariffmill.operators.hierarchy import own_level_columns
from tariffmill.plans.outlines import ROW_KEY
from tariffmill.schemas import CHAPTER_LABELS, LEVELS, OUTLINE_CELLS
from tariffmill.sources.inputs import Inputs


def indent_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each outline row's depth by counting the indent markers in its name."""
    depth = text.indent_depth(F.col("name"))
    return (
        Inputs(spark, data_dir)
        .outline_rows()
        .select(*ROW_KEY, "name", depth.alias("depth"))
    )


def chapter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each outline by its rule profile: ``standard``, ``deep`` or ``flat``."""
    outlines = (
        Inputs(spark, data_dir)
        .outline_rows()
        .select("outline_id", "chapter")
        .distinct()
    )
    return outlines.withColumn("profile", outline.profile())


def first_chapter_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each outline to the first matching row of the chapter lookup table."""
    inputs = Inputs(spark, data_dir)
    outlines = inputs.outline_rows().select("outline_id", "chapter").distinct()
    labelled = outline.attach_chapter_labels(outlines, inputs.chapters())
    return labelled.select("outline_id", "chapter", *CHAPTER_LABELS)


def attach_chapter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the section and chapter labels to every outline row."""
    inputs = Inputs(spark, data_dir)
    labelled = outline.attach_chapter_labels(inputs.outline_rows(), inputs.chapters())
    return labelled.select(*ROW_KEY, "name", *CHAPTER_LABELS)


def drop_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outline rows that are not captions."""
    rows = outline.drop_captions(Inputs(spark, data_dir).outline_rows())
    return rows.select(*ROW_KEY, *OUTLINE_CELLS)


def depth_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outline rows, excluding deep-chapter rows that exceed the maximum depth."""
    rows = outline.drop_too_deep(Inputs(spark, data_dir).outline_rows())
    return rows.select(*ROW_KEY, *OUTLINE_CELLS)


def name_from_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose name was backfilled from the next row."""
    rows = _load_repaired_with_original(spark, data_dir)
    return rows.filter(F.col("name") != F.col("printed_name")).select(
        *ROW_KEY, "major", "name"
    )


def major_lookahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the depth-1 rows whose major code was backfilled from the next, deeper row."""
    rows = _load_repaired_with_original(spark, data_dir)
    return rows.filter(F.col("major_from") == "next").select(*ROW_KEY, "major", "name")


def major_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows outside the flat chapter whose major code was forward-filled."""
    rows = _load_repaired_with_original(spark, data_dir).filter(
        F.col("major_from") == "previous"
    )
    return rows.filter(~outline.is_flat_chapter()).select(*ROW_KEY, "major", "name")


def major_fill_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows in the flat chapter whose major code was forward-filled."""
    flat_rows = Inputs(spark, data_dir).outline_rows().filter(outline.is_flat_chapter())
    rows = outline.apply_over_outlines(flat_rows, outline.repair)
    return rows.filter(F.col("major_from") == "previous").select(
        *ROW_KEY, "major", "name"
    )


def minor_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose minor code was backfilled from subsequent rows."""
    rows = _load_repaired_with_original(spark, data_dir)
    return rows.filter(F.col("minor") != F.col("printed_minor")).select(
        *ROW_KEY, "minor", "name"
    )


def assemble_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repaired row's full code, built from its major and minor codes."""
    return _load_repaired_with_original(spark, data_dir).select(
        *ROW_KEY, "major", "minor", "code"
    )


def leaf_header_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each repaired row as a product (leaf) or a header, based on its unit."""
    return _load_repaired_with_original(spark, data_dir).select(
        *ROW_KEY, "name", "unit2", "is_leaf"
    )


def level_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each repaired row's name to the level column for its depth, before label inheritance."""
    return (
        _load_repaired_with_original(spark, data_dir)
        .withColumns(own_level_columns())
        .select(*ROW_KEY, *LEVELS)
    )


def _load_repaired_with_original(spark: SparkSession, data_dir: str) -> DataFrame:
    original_columns = {"printed_name": F.col("name"), "printed_minor": F.col("minor")}
    rows = Inputs(spark, data_dir).outline_rows().withColumns(original_columns)
    return outline.apply_over_outlines(rows, outline.repair)
