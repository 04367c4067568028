"""Extract outlines (the rows of a tariff page) and fill in their blank cells.

A schedule prints a code only where it changes and shows nesting by leading indent marks. Blank
cells are ``''``; null means that the row had no such cell.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tariffmill.functions.codes import assemble_code, chapter_from_label
from tariffmill.functions.text import indent_depth
from tariffmill.functions.urls import chapter_from_url
from tariffmill.operators.groups import GroupOperator, Groups, apply_over_groups
from tariffmill.schemas import CHAPTER_LABELS, LEVELS, OUTLINE_CELLS
from tariffmill.sources.pages import explode_table_rows

PREAMBLE_ROWS = 5
MIN_CELLS = 3
CAPTION_PREFIX = "第"

# Iron and steel nests one level deeper than a master supports; tin has almost no nesting.
DEEP_CHAPTER = "72"
FLAT_CHAPTER = "80"

# Depths at which a header's blank minor code is backfilled from its first product.
MINOR_FILL_DEPTHS = (2, 3, 4)

# A page's rows are exploded from a single stored value, so they always fit in one task.
PAGE_GROUPS = Groups(keys=("page_id",), order=("row_no",))

# Returns a cell by name, from either a DataFrame row or an array element.
CellAccessor = Callable[[str], Column]


def is_deep_chapter() -> Column:
    """Return whether the row belongs to the deeply nested chapter."""
    return F.col("chapter") == DEEP_CHAPTER


def is_flat_chapter() -> Column:
    """Return whether the row belongs to the flat chapter."""
    return F.col("chapter") == FLAT_CHAPTER


def profile() -> Column:
    """Return the name of the rule profile that applies to the row's chapter."""
    return (
        F.when(is_deep_chapter(), "deep")
        .when(is_flat_chapter(), "flat")
        .otherwise("standard")
    )


def is_product(get_cell: CellAccessor = F.col) -> Column:
    """Return whether the row is a product (leaf node). Only headers have a blank ``unit2``."""
    return ~get_cell("unit2").eqNullSafe("")


def is_caption(get_cell: CellAccessor = F.col) -> Column:
    """Return whether the row is a sub-chapter caption: it has no code or hierarchy level."""
    return (
        (get_cell("major") == "")
        & (get_cell("minor") == "")
        & get_cell("name").startswith(CAPTION_PREFIX)
    )


def is_too_deep(get_cell: CellAccessor = F.col) -> Column:
    """Return whether the row is in the deep chapter and nested below a master's last level."""
    return is_deep_chapter() & (indent_depth(get_cell("name")) >= len(LEVELS))


def is_past_preamble() -> Column:
    """Return whether the table row comes after the title rows at the top of every page."""
    return F.col("row_no") >= PREAMBLE_ROWS


def is_body_row() -> Column:
    """Return whether the row is past the preamble and has cells for both codes and a name."""
    return is_past_preamble() & (F.size("cells") >= MIN_CELLS)


def extract_outline_columns(rows: DataFrame) -> DataFrame:
    """Filter to body rows and expand ``cells`` into the five outline columns."""
    cell_columns = {
        name: F.get("cells", index) for index, name in enumerate(OUTLINE_CELLS)
    }
    return rows.filter(is_body_row()).withColumns(cell_columns).drop("cells")


def drop_captions(outline: DataFrame) -> DataFrame:
    """Remove sub-chapter captions."""
    return outline.filter(~is_caption())


def drop_too_deep(outline: DataFrame) -> DataFrame:
    """Remove deep-chapter rows nested below a master's last level."""
    return outline.filter(~is_too_deep())


def read_outlines(pages: DataFrame) -> DataFrame:
    """Explode each page's ``content`` into outline rows and add ``chapter`` from the URL."""
    rows = explode_table_rows(
        pages.withColumn("chapter", chapter_from_url(F.col("url")))
    )
    return drop_captions(extract_outline_columns(rows))


def apply_over_outlines(outline_rows: DataFrame, operator: GroupOperator) -> DataFrame:
    """Apply an operator to outlines that are stored row by row and so can be of any length."""
    return apply_over_groups(outline_rows, ["outline_id"], ["row_no"], operator)


def apply_over_repaired(outline_rows: DataFrame, operator: GroupOperator) -> DataFrame:
    """Run :func:`repair`, then the operator, on each outline with no shuffle in between."""
    return apply_over_outlines(
        outline_rows, lambda rows, groups: operator(repair(rows, groups), groups)
    )


def get_chapter_labels(chapters: DataFrame) -> DataFrame:
    """Return the labels of each two-digit ``chapter`` from its first row in the curated list."""
    chapter = chapter_from_label(F.col("chapter_no")).alias("chapter")
    first_line = F.min_by(F.struct(*CHAPTER_LABELS), "ordinal").alias("line")
    return chapters.groupBy(chapter).agg(first_line).select("chapter", "line.*")


def attach_chapter_labels(rows: DataFrame, chapters: DataFrame) -> DataFrame:
    """Left join the section and chapter labels, which are null for unlisted chapters."""
    return rows.join(get_chapter_labels(chapters), "chapter", "left")


def repair(outline: DataFrame, outlines: Groups) -> DataFrame:
    """Fill blank names and codes from neighbouring rows, and add the derived columns.

    * A row with a code but a blank name takes the next row's name.
    * A blank major code is forward-filled. At depth 1, it is backfilled instead if the next row is
      deeper. At depth 0 it stays blank, as does that of the rows under it.
    * A header's blank minor code is backfilled from its first product.

    In the flat chapter, only depth-1 major codes are filled, from the previous row. The result adds
    ``depth``, ``code``, ``is_leaf`` and ``major_from`` (``own``, ``next`` or ``previous``).
    """
    rows = drop_too_deep(drop_captions(outline))
    rows = outlines.look_ahead(rows, len(MINOR_FILL_DEPTHS), _fill_from_below)
    rows = outlines.forward_fill(rows, "major").fillna("", "major")
    code = assemble_code(F.col("major"), F.col("minor"))
    return rows.withColumns({"code": code, "is_leaf": is_product()})


def major_source(major: Column, name: Column, next_name: Column) -> Column:
    """Return the major code's source row given the raw cells: ``own``, ``next`` or ``previous``."""
    depth = indent_depth(name)
    return (
        F.when((major != "") | (depth == 0), "own")
        .when(is_flat_chapter(), F.when(depth == 1, "previous").otherwise("own"))
        .when((depth == 1) & (indent_depth(next_name) > 1), "next")
        .otherwise("previous")
    )


def resolve_major(source: Column, major: Column, next_major: Column) -> Column:
    """Return the major code chosen by :func:`major_source`, or null if it needs a forward fill."""
    return F.when(source == "own", major).when(source == "next", next_major)


def fill_name(major: Column, name: Column, next_name: Column) -> Column:
    """Return the row's name, or the next row's if the name was printed there instead."""
    return F.when(
        ~is_flat_chapter() & (major != "") & (name == ""), next_name
    ).otherwise(name)


def fill_minor(lead: Callable[[str, int], Column]) -> Column:
    """Return the minor code, backfilling a blank through consecutive headers of increasing depth.

    ``lead(name, offset)`` returns the named cell of the row ``offset`` rows ahead.
    """
    max_offset = len(MINOR_FILL_DEPTHS)
    minors = [lead("minor", offset) for offset in range(max_offset + 1)]
    depths = [lead("depth", offset) for offset in range(max_offset)]
    minor = minors[max_offset]
    for offset in reversed(range(max_offset)):
        should_backfill = (minors[offset] == "") & depths[offset].isin(
            *MINOR_FILL_DEPTHS
        )
        should_backfill &= (
            depths[offset] > depths[offset - 1] if offset else ~is_flat_chapter()
        )
        minor = F.when(should_backfill, minor).otherwise(minors[offset])
    return F.coalesce(minor, F.lit(""))


def _fill_from_below(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Apply all backfill repairs. Major codes that need a forward fill are left null."""

    def lead(column: str, offset: int) -> Column:
        return F.lead(column, offset).over(window) if offset else F.col(column)

    major = F.col("major")
    name = F.col("name")
    next_name = F.col("next_name")
    return (
        rows.withColumn("next_name", F.lead(name, default="").over(window))
        .withColumn("next_major", F.lead(major, default="").over(window))
        .withColumn("major_from", major_source(major, name, next_name))
        .withColumn("name", fill_name(major, name, next_name))
        .withColumn(
            "major", resolve_major(F.col("major_from"), major, F.col("next_major"))
        )
        .withColumn("depth", indent_depth(name))
        .withColumn("minor", fill_minor(lead))
        .drop("next_name", "next_major")
    )
