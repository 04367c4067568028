"""Column expressions for product names and other labels."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The full-width hyphen (U+FF0D) that tariff schedules repeat to show nesting.
INDENT = "－"

WHITE_SPACE = r"\p{IsWhite_Space}"


def strip_indent(name: Column) -> Column:
    """Remove the leading indent characters from ``name``."""
    return F.ltrim(name, F.lit(INDENT))


def indent_depth(name: Column) -> Column:
    """Count the leading indent characters. Other kinds of hyphen are not counted."""
    return F.length(name) - F.length(strip_indent(name))


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def first_token(label: Column) -> Column:
    """Return the text before the first ``_``, or the whole label if it has none."""
    return F.substring_index(label, "_", 1)


def second_token(label: Column) -> Column:
    """Return the second ``_``-delimited token, or null if the label has no ``_``."""
    return F.when(
        label.contains("_"),
        F.substring_index(F.substring_index(label, "_", 2), "_", -1),
    )


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the order given."""
    names = (
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    )
    return F.array_remove(F.array(*names), "")


def to_ascii_digits(text: Column) -> Column:
    """Replace full-width digits with ASCII digits."""
    return F.translate(text, "０１２３４５６７８９", "0123456789")


def without_white_space(text: Column) -> Column:
    """Remove all Unicode whitespace."""
    return F.regexp_replace(text, f"{WHITE_SPACE}+", "")


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, rf"\A{WHITE_SPACE}+|{WHITE_SPACE}+\z", "")


def char_ngrams(text: Column, n: int) -> Column:
    """Return the distinct character n-grams; empty if ``text`` is shorter than ``n``."""
    # Each match consumes one whole code point, so surrogate pairs are never split.
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))."), 1)
    )


def nfkc(text: Column) -> Column:
    """Normalize ``text`` to Unicode NFKC, which unifies full-width and half-width forms.

    Spark has no built-in for this, so it runs as a pandas UDF. Apply it to distinct values to
    limit the overhead.
    """

    @F.pandas_udf("string")
    def normalize_nfkc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFKC")

    # Mark as nondeterministic so the optimizer does not duplicate the UDF in downstream filters.
    return normalize_nfkc.asNondeterministic()(text)
