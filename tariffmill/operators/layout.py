"""Detect and parse pages that deviate from the standard layout."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tariffmill.functions.text import (
    INDENT,
    WHITE_SPACE,
    to_ascii_digits,
    is_true,
    is_full_match,
    true_condition_names,
)
from tariffmill.functions.urls import chapter_from_url
from tariffmill.operators.outline import (
    MIN_CELLS,
    drop_captions,
    is_body_row,
    is_caption,
    is_past_preamble,
)
from tariffmill.schemas import OUTLINE_CELLS
from tariffmill.sources.pages import (
    limit_arrow_batch_size,
    parse_page_cells,
    explode_table_rows,
)

REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

MAJOR_PATTERN = r"(?:[0-9]{2}|[0-9]{4})\.[0-9]{2}"
MINOR_PATTERN = "[0-9]{3}"
UNIT_PATTERN = "[A-Z][A-Z0-9]{0,2}"
# Also matches codes whose digits are missing or mistyped as letters.
DAMAGED_CODE_PATTERN = "[A-Za-z.]*[0-9][0-9A-Za-z.]*"

# The text that identifies each column in a title row.
COLUMN_TITLES = {
    "major": "上位",
    "minor": "下位",
    "name": "名称",
    "unit1": "Ⅰ",
    "unit2": "Ⅱ",
}

# Dash variants that editors and converters substitute for the indent mark.
OTHER_DASHES = "-‐–—―−"


def check_layout(pages: DataFrame) -> DataFrame:
    """Count each page's body rows with missing cells, undecodable bytes or malformed codes."""
    fault_conditions = {
        "n_short": F.size("cells") < len(OUTLINE_CELLS),
        "n_garbled": _is_garbled(),
        "n_odd_codes": ~_are_valid_codes(F.get("cells", 0), F.get("cells", 1)),
    }
    counts_df = (
        explode_table_rows(pages.select("page_id", "content"), keep_empty=True)
        .groupBy("page_id")
        .agg(
            F.count("row_no").alias("n_rows"),
            F.count_if(is_body_row()).alias("n_body"),
            *(
                F.count_if(is_body_row() & condition).alias(name)
                for name, condition in fault_conditions.items()
            ),
        )
    )
    return counts_df.withColumn(
        "healthy", (F.col("n_body") > 0) & (F.greatest(*fault_conditions) == 0)
    )


def find_outlines(pages: DataFrame) -> DataFrame:
    """Replace ``content`` with outline rows, inferring the body's start and the column order.

    A title row that names all columns determines their order. Otherwise the code and name columns
    are inferred by majority vote over the rows' cell patterns, and the standard order applies unless
    the majority contradicts it. The body consists of the rows that match this layout. Pages may be
    UTF-8 and have any number of extra columns. Cell text is unchanged, and missing cells are null.
    """
    rows_df = _locate_row_cells(pages, nested=True).filter(
        _is_outline_row() & (F.size("cells") >= MIN_CELLS)
    )
    body_df = rows_df.withColumns(_cells_by_role("printed")).filter(
        ~is_true(is_caption())
    )
    return body_df.select(*pages.drop("content").columns, "row_no", *OUTLINE_CELLS)


def recover_outlines(pages: DataFrame) -> DataFrame:
    """Extract rows like :func:`find_outlines` and clean their cells for building a master.

    Ignores footnote tables nested in cells, removes undecodable bytes, and normalizes full-width
    digits and dash variants. Missing digits or cells are not imputed, and their rows are kept.

    The result matches :func:`~tariffmill.operators.outline.read_outlines` with two extra columns.
    ``faults`` lists the problems found in a row. ``drifted`` is true for all rows of a page that has
    a fault, or has non-outline rows before the end of its body that the standard parser would read.
    """
    pages = pages.withColumn("chapter", chapter_from_url(F.col("url")))
    rows_df = _locate_row_cells(pages, nested=False)
    original_cells = _cells_by_role("cells")
    major = F.col("major")
    minor = F.col("minor")
    name = F.col("name")
    positions = F.array(*(f"{role}_at" for role in OUTLINE_CELLS))
    fault_conditions = {
        "moved_columns": positions != F.lit(list(range(len(OUTLINE_CELLS)))),
        "short_preamble": ~is_past_preamble(),
        "missing_cells": F.col("unit2").isNull(),
        "undecodable_bytes": F.col("garbled"),
        "full_width_digits": (major != original_cells["major"])
        | (minor != original_cells["minor"]),
        "malformed_code": ~_are_valid_codes(major, minor),
        "foreign_dashes": name != original_cells["name"],
    }
    rows_df = rows_df.withColumns(
        {"fits": _is_outline_row(), "faults": true_condition_names(fault_conditions)}
    )
    body_df = drop_captions(
        rows_df.withColumn("drifted", _has_layout_drift()).filter("fits")
    )
    passthrough_cols = pages.drop("content").columns
    return body_df.select(
        *passthrough_cols, "row_no", *OUTLINE_CELLS, "faults", "drifted"
    )


def _locate_row_cells(pages: DataFrame, nested: bool) -> DataFrame:
    """Return all table rows with raw ``printed``, cleaned ``cells`` and five normalized columns."""
    limit_arrow_batch_size(pages.sparkSession)
    table = parse_page_cells(F.col("content"), any_encoding=True, nested=nested)
    rows_df = (
        pages.withColumn("table", table)
        .withColumn("n_units", _count_units_by_column(F.col("table")))
        .select("*", F.posexplode_outer("table").alias("row_no", "cells"))
        .drop("content", "table")
    )
    cleaned_cells = F.when(
        _is_garbled(), F.transform("cells", _strip_replacement_chars)
    ).otherwise(F.col("cells"))
    cell_cols = {
        "printed": F.col("cells"),
        "garbled": _is_garbled(),
        "cells": cleaned_cells,
    }
    cells = _cells_by_role("cells")
    code_cols = {
        role: F.coalesce(_normalize_code(cells[role]), F.lit(""))
        for role in ("major", "minor")
    }
    normalized_cols = cells | code_cols | {"name": _restore_indent(cells["name"])}
    return _infer_column_positions(rows_df.withColumns(cell_cols)).withColumns(
        normalized_cols
    )


def _cells_by_role(cells_col: str) -> dict[str, Column]:
    return {role: F.get(cells_col, F.col(f"{role}_at")) for role in OUTLINE_CELLS}


def _is_outline_row() -> Column:
    """Check whether a row from :func:`_locate_row_cells` looks like an outline row."""
    name = F.col("name")
    cells = _cells_by_role("cells")
    has_code = is_full_match(F.col("major"), DAMAGED_CODE_PATTERN) | is_full_match(
        F.col("minor"), DAMAGED_CODE_PATTERN
    )
    has_blank_codes = is_full_match(F.concat(cells["major"], cells["minor"]), r"\.*")
    is_nested_or_product = name.startswith(INDENT) | is_full_match(
        F.col("unit2"), UNIT_PATTERN
    )
    return name.isNotNull() & is_true(has_code | has_blank_codes | is_nested_or_product)


def _count_units_by_column(table: Column) -> Column:
    """Count the unit cells in each column of a page, up to the width of its widest row."""

    def increment_if_unit(n_units: Column, cell: Column) -> Column:
        return F.zeroifnull(n_units) + is_true(
            is_full_match(_strip_replacement_chars(cell), UNIT_PATTERN)
        ).cast("int")

    initial_counts = F.array_repeat(F.lit(0), len(OUTLINE_CELLS))
    return F.aggregate(
        table,
        initial_counts,
        lambda acc, cells: F.zip_with(acc, cells, increment_if_unit),
    )


def _infer_column_positions(df: DataFrame) -> DataFrame:
    """Add ``<role>_at`` columns holding the page's column index for each cell role."""

    def index_of(array_col: str, value: str) -> Column:
        return F.nullifzero(F.array_position(array_col, value)).cast("int") - 1

    def most_common_index(kind: str, required_kind: str) -> Column:
        row_index = F.when(
            F.array_contains("kinds", required_kind), index_of("kinds", kind)
        )
        return F.mode(row_index, deterministic=True).over(_page_window())

    title_positions = F.array_compact(
        F.array(*(index_of("cells", title) for title in COLUMN_TITLES.values()))
    )
    candidate_positions = {
        "titled": F.min(
            F.when(F.size(title_positions) == len(COLUMN_TITLES), title_positions)
        ).over(_page_window()),
        # In a non-product row, a line number could be mistaken for the minor code.
        "voted": F.array(
            *map(most_common_index, OUTLINE_CELLS[:3], ("major", "unit", "major"))
        ),
    }
    candidates_df = df.withColumn(
        "kinds", F.transform("cells", _classify_cell)
    ).withColumns(candidate_positions)
    default_positions = F.lit(list(range(len(OUTLINE_CELLS))))
    is_default_order = (
        F.size(F.filter("voted", lambda position, index: position != index)) == 0
    )
    positions = F.coalesce(
        "titled",
        F.when(is_default_order, default_positions),
        _append_unit_positions(F.col("voted")),
    )
    return candidates_df.withColumn("places", positions).withColumns(
        {
            f"{role}_at": F.col("places")[index]
            for index, role in enumerate(OUTLINE_CELLS)
        }
    )


def _append_unit_positions(known_positions: Column) -> Column:
    """Append the positions of the two unit columns to those of the codes and the name.

    Every product has a second unit, so it is the unassigned column with the most units. Ties, such
    as with a later remarks column, go to the first. The first unit is the unassigned column before.
    """
    unassigned = F.array_except(
        F.sequence(F.lit(0), F.size("n_units") - 1), known_positions
    )
    unit_counts = F.transform(
        F.slice(unassigned, 2, F.size(unassigned)),
        lambda index: F.col("n_units")[index],
    )
    return F.concat(
        known_positions,
        F.slice(
            unassigned,
            F.array_position(unit_counts, F.array_max(unit_counts)).cast("int"),
            2,
        ),
    )


def _classify_cell(cell: Column) -> Column:
    def allow_full_width(pattern: str) -> str:
        return pattern.replace("[0-9]", "[0-9０-９]").replace(r"\.", "[.．]")

    return (
        F.when(cell == "", "blank")
        .when(is_full_match(cell, allow_full_width(MAJOR_PATTERN)), "major")
        .when(is_full_match(cell, allow_full_width(MINOR_PATTERN)), "minor")
        .when(is_full_match(cell, UNIT_PATTERN), "unit")
        .when(cell.rlike(r"\p{L}"), "name")
    )


def _has_layout_drift() -> Column:
    matches_layout = F.col("fits")
    row_no = F.col("row_no")
    window = _page_window()
    is_unexpected = ~matches_layout & is_past_preamble() & (F.size("cells") > 0)
    has_unexpected_row = F.min(F.when(is_unexpected, row_no)).over(window) < F.max(
        F.when(matches_layout, row_no)
    ).over(window)
    return is_true(has_unexpected_row) | F.bool_or(
        matches_layout & (F.size("faults") > 0)
    ).over(window)


def _page_window() -> WindowSpec:
    return Window.partitionBy("page_id")


def _are_valid_codes(major: Column, minor: Column) -> Column:
    return is_full_match(major, f"|{MAJOR_PATTERN}") & is_full_match(
        minor, f"|{MINOR_PATTERN}"
    )


def _is_garbled() -> Column:
    return F.array_join("cells", "").contains(REPLACEMENT_CHAR)


def _strip_replacement_chars(cell: Column) -> Column:
    return F.regexp_replace(cell, f"{WHITE_SPACE}*{REPLACEMENT_CHAR}{WHITE_SPACE}*", "")


def _normalize_code(cell: Column) -> Column:
    return F.replace(to_ascii_digits(cell), F.lit("．"), F.lit("."))


def _restore_indent(name: Column) -> Column:
    return F.regexp_replace(name, rf"\G[{OTHER_DASHES}{INDENT}]", INDENT)
