"""Parse stored statistics API responses: metadata lines, a marker line, then CSV.

Only built-in expressions are used, so response bodies are parsed in the JVM without a shuffle.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmill.functions.text import blank_to_null, is_true
from tariffmill.schemas import PULL_KEY, RESPONSE_HEADERS

# The marker that precedes the CSV section, and the metadata fields used for pagination.
DATA_MARKER = '"VALUE"'
CURSOR_FIELD = "NEXT_KEY"
TOTAL_FIELD = "TOTAL_NUMBER"

FIRST_POSITION = 1

ROW_COLUMNS = ["response_id", "line_no", *PULL_KEY, *RESPONSE_HEADERS]

_LINE_PATTERN = r"(?:[^\r\n]++|\r(?!\n))++"
_LINE_ENDINGS_PATTERN = r"(?:\r?\n)*+"

# Matches a comma and the following field, capturing the field without its closing quote.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+|[^,]*+)'


def has_data_marker(body: Column) -> Column:
    """Check whether the body has a CSV section. Error and "no result" responses do not."""
    return is_true(body.contains(DATA_MARKER))


def next_position(body: Column) -> Column:
    """Return the start position of the next page, or ``FIRST_POSITION`` on the last page."""
    return F.coalesce(
        _extract_metadata_number(body, CURSOR_FIELD), F.lit(FIRST_POSITION)
    )


def declared_row_count(body: Column) -> Column:
    """Return the total row count the API reports for the pull, or null if it is missing."""
    return _extract_metadata_number(body, TOTAL_FIELD)


def header_line(body: Column) -> Column:
    """Return the first non-empty line of the CSV section, or null if there is none."""
    return blank_to_null(
        F.regexp_extract(
            body, f"{DATA_MARKER}{_LINE_ENDINGS_PATTERN}({_LINE_PATTERN})", 1
        )
    )


def has_data(body: Column) -> Column:
    """Check whether the CSV section has a header and at least one data line."""
    return is_true(
        body.rlike(f"{DATA_MARKER}(?:{_LINE_ENDINGS_PATTERN}{_LINE_PATTERN}){{2}}")
    )


def row_count(body: Column) -> Column:
    """Count the rows that :func:`response_rows` returns for the body."""
    valid_lines = F.filter(
        _split_csv_lines(body),
        lambda line, index: (index > 0) & _has_balanced_quotes(line),
    )
    return F.zeroifnull(F.array_size(valid_lines))


def parse_header_names(header: Column) -> Column:
    """Parse a header line into an array of column names."""
    return F.transform(_fields(header), _unescape)


def parse_lines(responses: DataFrame) -> DataFrame:
    """Parse each data line into an observation with ``response_id``, ``line_no`` and the pull key.

    Columns are resolved from each response's header, so their order may vary. Missing columns and
    empty fields become null; all other values remain untrimmed strings. ``line`` holds the raw text
    of malformed lines (those with unbalanced quotes) and is null otherwise.
    """
    line = F.col("line")
    parsed = _parse_fields(_explode_lines(responses).filter(~is_sentinel()))
    return parsed.select(
        *ROW_COLUMNS, F.when(~_has_balanced_quotes(line), line).alias("line")
    )


def filter_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the well-formed observations from stored :func:`parse_lines` output."""
    return parsed.filter(F.col("line").isNull()).drop("line")


def filter_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines with unbalanced quotes from stored :func:`parse_lines` output."""
    return parsed.filter(F.col("line").isNotNull()).select(
        "response_id", "line_no", *PULL_KEY, "line"
    )


def response_rows(responses: DataFrame) -> DataFrame:
    """Parse responses into :func:`filter_valid_rows` output, for jobs that ignore malformed lines."""
    return (
        parse_rows_with_sentinels(responses).filter(~is_sentinel()).select(ROW_COLUMNS)
    )


def parse_rows_with_sentinels(responses: DataFrame) -> DataFrame:
    """Return :func:`response_rows` with all columns except ``body``, plus a sentinel row per response.

    Sentinels let a single scan of the bodies account for every response, even those with no rows.
    """
    lines = _explode_lines(responses).filter(
        is_sentinel() | _has_balanced_quotes(F.col("line"))
    )
    return _parse_fields(lines).drop("line")


def is_sentinel() -> Column:
    """Check whether a row from :func:`parse_rows_with_sentinels` is a sentinel rather than data."""
    return F.zeroifnull("line_no") == 0


def header_layouts(responses: DataFrame) -> DataFrame:
    """Return each year's distinct header lines with their missing and extra column names."""
    layouts = (
        responses.groupBy("period_year", header_line(F.col("body")).alias("header"))
        .agg(
            F.count("*").alias("n_responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .filter(F.col("header").isNotNull())
    )
    actual_names = parse_header_names(F.col("header"))
    expected_names = list(RESPONSE_HEADERS.values())
    return layouts.withColumns(
        {
            "missing": F.array_except(F.lit(expected_names), actual_names),
            "extra": F.filter(actual_names, lambda name: ~name.isin(expected_names)),
        }
    )


def _parse_fields(lines: DataFrame) -> DataFrame:
    tokenized = lines.withColumn("fields", _fields(F.col("line")))
    return tokenized.withColumns(_extract_fields()).drop("fields", "positions")


def _explode_lines(responses: DataFrame) -> DataFrame:
    """Explode bodies into CSV lines (header at 0), with the ``positions`` of the expected columns."""
    passthrough_columns = [column for column in responses.columns if column != "body"]
    return (
        responses.withColumn("lines", _split_csv_lines(F.col("body")))
        .withColumn("names", parse_header_names(F.get("lines", 0)))
        .withColumn("positions", _header_positions())
        .select(
            *passthrough_columns,
            "positions",
            F.posexplode_outer("lines").alias("line_no", "line"),
        )
    )


@cache
def _header_positions() -> Column:
    positions = (F.array_position("names", name) for name in RESPONSE_HEADERS.values())
    return F.array(*(position.cast("int") - 1 for position in positions))


@cache
def _extract_fields() -> dict[str, Column]:
    return {
        name: blank_to_null(_unescape(F.get("fields", F.col("positions")[index])))
        for index, name in enumerate(RESPONSE_HEADERS)
    }


def _split_csv_lines(body: Column) -> Column:
    """Return the non-empty lines after the data marker, or null if the marker is missing."""
    csv = F.substr(body, F.nullifzero(F.instr(body, DATA_MARKER)) + len(DATA_MARKER))
    return F.regexp_extract_all(csv, F.lit(_LINE_PATTERN), 0)


def _extract_metadata_number(body: Column, name: str) -> Column:
    return F.regexp_extract(body, f'"{name}","([0-9]{{1,18}})"', 1).try_cast("bigint")


def _has_balanced_quotes(line: Column) -> Column:
    n_quotes = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    return n_quotes % 2 == 0


def _fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)


def _unescape(field: Column) -> Column:
    unquoted = F.replace(F.substr(field, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unquoted).otherwise(field)
