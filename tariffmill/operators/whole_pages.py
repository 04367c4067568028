"""Extract labelled products from a page's table using array expressions within a single row.

This applies the rules of :mod:`outline` and :mod:`hierarchy` to arrays instead of windows. A page
is a single stored value, so no shuffle is needed. Each page costs one sort and a fixed number of
passes. Each pass is a projection that references the previous pass's array several times, which
stops Spark from collapsing the projections and recomputing that array for every element.
"""

from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmill.functions.arrays import forward_fill, aggregate_over_runs
from tariffmill.functions.codes import assemble_code, code_prefix
from tariffmill.functions.text import indent_depth
from tariffmill.operators import hierarchy, outline
from tariffmill.operators.hierarchy import KEY_LENGTHS
from tariffmill.schemas import LEVELS, OUTLINE_CELLS

_ROWS_COLUMN = "_rows"


def extract_page_products(pages: DataFrame, table: Column) -> DataFrame:
    """Return one row per product in each page's ``table``, an array of arrays of cell strings.

    ``pages`` must have a ``chapter`` column. The result has the input columns followed by
    ``row_no``, ``hs_code``, the six levels and ``unit2``.
    """
    projections, products = _build_expression_plan()
    df = pages.withColumn(_ROWS_COLUMN, table)
    for columns in projections:
        df = df.withColumns(columns)
    return df.select(*pages.columns, F.inline(products))


@cache
def _build_expression_plan() -> tuple[list[dict[str, Column]], Column]:
    """Build the projections and output column. Cached: they take thousands of calls to build."""
    repairs = [
        {_ROWS_COLUMN: rows}
        for rows in (_build_outline(), _backfill_rows(), _sort_by_code())
    ]
    return [*repairs, _find_headers()], _build_products()


def _build_outline() -> Column:
    """Convert body rows to structs and keep those that belong to the hierarchy."""

    def to_struct(cells: Column, row_no: Column) -> Column:
        fields = (
            F.get(cells, index).alias(name) for index, name in enumerate(OUTLINE_CELLS)
        )
        is_body = (row_no >= outline.PREAMBLE_ROWS) & (
            F.size(cells) >= outline.MIN_CELLS
        )
        return F.when(is_body, F.struct(row_no.alias("row_no"), *fields))

    def is_hierarchy_row(row: Column) -> Column:
        is_excluded = outline.is_caption(row.getField) | outline.is_too_deep(
            row.getField
        )
        return row.isNotNull() & ~is_excluded

    return F.filter(F.transform(_ROWS_COLUMN, to_struct), is_hierarchy_row)


def _backfill_rows() -> Column:
    """Backfill names and major codes. Major codes that need a forward fill are left null."""

    def backfill(row: Column, index: Column) -> Column:
        next_row = F.get(_ROWS_COLUMN, index + 1)
        next_major, next_name = (
            F.coalesce(next_row[field], F.lit("")) for field in ("major", "name")
        )
        source = outline.major_source(row["major"], row["name"], next_name)
        name = outline.fill_name(row["major"], row["name"], next_name)
        return F.struct(
            outline.resolve_major(source, row["major"], next_major).alias("major"),
            name.alias("name"),
            indent_depth(name).alias("depth"),
            *(row[field].alias(field) for field in ("row_no", "minor", "unit2")),
        )

    return F.transform(_ROWS_COLUMN, backfill)


def _sort_by_code() -> Column:
    """Assemble each row's full code and sort the rows by it."""

    def add_code(major: Column, index: Column) -> Column:
        def get_cell(name: str, offset: int = 0) -> Column:
            return F.get(_ROWS_COLUMN, index + offset)[name]

        code = assemble_code(F.coalesce(major, F.lit("")), outline.fill_minor(get_cell))
        fields = (
            get_cell(name).alias(name) for name in ("row_no", "depth", "name", "unit2")
        )
        return F.struct(
            code.alias("code"), *fields, outline.is_product(get_cell).alias("is_leaf")
        )

    return F.sort_array(
        F.transform(forward_fill(F.col(_ROWS_COLUMN)["major"]), add_code)
    )


def _find_headers() -> dict[str, Column]:
    """For each prefix length, find each row's headers among the rows sharing its code prefix."""
    rows = F.col(_ROWS_COLUMN)

    def get_unique_headers(length: int, run: Column) -> Column:
        def get_unique_header(level: int) -> Column:
            candidates = F.filter(
                run,
                lambda row: hierarchy.is_candidate_header(level, length, row.getField),
            )
            return F.when(F.size(candidates) == 1, candidates[0]["name"]).alias(
                LEVELS[level]
            )

        return F.struct(
            *(
                get_unique_header(level)
                for level in KEY_LENGTHS
                if length in KEY_LENGTHS[level]
            )
        )

    def has_new_prefix(length: int, index: Column) -> Column:
        current, previous = (
            code_prefix(F.get(rows, i)["code"], length) for i in (index, index - 1)
        )
        return current != previous

    return {
        f"_found{n}": aggregate_over_runs(
            rows, partial(has_new_prefix, n), partial(get_unique_headers, n)
        )
        for n in sorted(set().union(*KEY_LENGTHS.values()))
    }


def _build_products() -> Column:
    """Build the array of products, each with its own label and its inherited labels."""
    rows = F.col(_ROWS_COLUMN)

    def get_inherited_label(level: int, index: Column) -> Column:
        matches = (F.col(f"_found{length}")[index] for length in KEY_LENGTHS[level])
        return F.coalesce(*(headers[LEVELS[level]] for headers in matches))

    def get_range_header(row: Column, index: Column) -> Column:
        return F.when(
            hierarchy.is_in_special_range(row.getField), get_inherited_label(4, index)
        )

    def build_product(nearest_range_header: Column, index: Column) -> Column:
        get_cell = rows[index].getField
        levels = hierarchy.own_level_columns(get_cell)
        for level in KEY_LENGTHS:
            levels[LEVELS[level]] = F.coalesce(
                levels[LEVELS[level]], get_inherited_label(level, index)
            )
        uses_range_fallback = (get_cell("depth") == 5) & hierarchy.is_in_special_range(
            get_cell
        )
        levels["level4"] = F.coalesce(
            levels["level4"], F.when(uses_range_fallback, nearest_range_header)
        )
        fields = dict(
            row_no=get_cell("row_no"),
            hs_code=get_cell("code"),
            **levels,
            unit2=get_cell("unit2"),
        )
        product = F.struct(*(value.alias(name) for name, value in fields.items()))
        return F.when(get_cell("is_leaf"), product)

    return F.array_compact(
        F.transform(forward_fill(F.transform(rows, get_range_header)), build_product)
    )
