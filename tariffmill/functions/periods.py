"""Column expressions for periods, each identified by ``period_year`` and ``period_month``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_STAMP_FORMAT = "yyyy-MM-dd_HH-mm-ss"

_SECONDS_PER_DAY = 86_400


def time_code(year: Column) -> Column:
    """Return the statistics service's time code for a year, such as ``2022000000``."""
    return F.concat(year.cast("string"), F.lit("000000"))


def month_index() -> Column:
    """Return the row's period as a month count, so that consecutive months differ by one."""
    return F.col("period_year") * 12 + F.col("period_month") - 1


def month_index_to_period(index: Column) -> tuple[Column, Column]:
    """Convert a :func:`month_index` to ``period_year`` and ``period_month`` columns."""
    return (
        F.floor(index / 12).cast("int").alias("period_year"),
        (F.pmod(index, 12) + 1).cast("int").alias("period_month"),
    )


def month_index_to_date(index: Column) -> Column:
    """Convert a :func:`month_index` to the first day of that month."""
    return F.make_date(*month_index_to_period(index), F.lit(1))


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def format_run_stamp(timestamp: Column) -> Column:
    """Format a timestamp for use in log names, in the session time zone."""
    return F.date_format(timestamp, RUN_STAMP_FORMAT)
