"""Column expressions for the labels and values of long-format statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tariffmill.functions.text import first_token, is_full_match, second_token

# Measure names, which follow the month in a label such as ``1月_金額``.
AMOUNT = "金額"
FIRST_QUANTITY = "数量1"
SECOND_QUANTITY = "数量2"


def extract_country_name(label: Column) -> Column:
    """Extract the name from a ``number_name`` label; null if the label has no ``_``."""
    return second_token(label)


def extract_month(measure_label: Column) -> Column:
    """Extract the month from a measure label: ``1月`` for ``1月_金額``."""
    return first_token(measure_label)


def extract_measure(measure_label: Column) -> Column:
    """Extract the measure from a label: ``金額`` for ``1月_金額``; null without a ``_``."""
    return second_token(measure_label)


def is_requested_month_measure(*measures: str) -> Column:
    """Check whether an observation reports one of ``measures`` for its requested month.

    This excludes yearly totals and rows that belong to other months.
    """
    label = F.col("measure_label")
    month = F.col("period_month").cast("string")
    # Matching against literal labels enables predicate pushdown, so Parquet can skip row groups.
    valid_labels = [
        f"{month_no}月_{measure}" for month_no in range(1, 13) for measure in measures
    ]
    return label.isin(valid_labels) & label.startswith(F.concat(month, F.lit("月")))


def is_whole_number(value: Column) -> Column:
    """Check whether the string is 1 to 12 ASCII digits, with no sign, separator or whitespace."""
    return is_full_match(value, "[0-9]{1,12}")


def whole_number(value: Column) -> Column:
    """Cast the string to ``bigint`` if it passes :func:`is_whole_number`, otherwise return null."""
    return F.when(is_whole_number(value), value.try_cast("bigint"))
