"""Data-quality checks on master tables. Empty strings are not null, and values are not trimmed."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmill.functions.codes import is_digit_code
from tariffmill.functions.text import indent_depth
from tariffmill.schemas import LEVELS, MASTER_COLUMNS
from tariffmill.workspace import stage

# Display name of each rule in audit logs.
CHECK_NAMES = {
    "missing": "欠損値",
    "wrong_depth": "-が{depth}つではない",
    "bad_code": "桁数が9桁ではない",
    "gap": "データ間抜け",
}


class Check(NamedTuple):
    """A data-quality rule applied to one column."""

    rule: str
    column: str
    fails: Column

    @property
    def name(self) -> str:
        """The check's display name in audit logs."""
        depth = LEVELS.index(self.column) if self.column in LEVELS else None
        return CHECK_NAMES[self.rule].format(depth=depth)


def missing_checks(columns: Sequence[str] = MASTER_COLUMNS) -> list[Check]:
    """Build a null check for each column."""
    return [Check("missing", column, F.col(column).isNull()) for column in columns]


def depth_checks() -> list[Check]:
    """Build checks that flag labels below the top level whose indent depth is not their level."""
    return [
        Check("wrong_depth", level, indent_depth(F.col(level)) != depth)
        for depth, level in enumerate(LEVELS[1:], start=1)
    ]


def code_checks() -> list[Check]:
    """Build the check that flags an ``hs_code`` that is null or not nine digits."""
    return [Check("bad_code", "hs_code", ~is_digit_code(F.col("hs_code")))]


def gap_checks() -> list[Check]:
    """Build checks that flag a null hierarchy level when a deeper level is populated."""
    return [
        Check(
            "gap",
            level,
            F.col(level).isNull() & F.coalesce(*LEVELS[depth + 1 :]).isNotNull(),
        )
        for depth, level in enumerate(LEVELS[:-1])
    ]


def run_audit(
    masters: DataFrame, by: Sequence[str] = (), checks: Sequence[Check] | None = None
) -> DataFrame:
    """Count failing rows per master and check in a single aggregation.

    ``by`` lists the grouping columns that identify a master. By default, all other columns are
    checked for nulls, and the remaining checks run if their column is present. Each result row has
    a 1-based ``check_no``, ``column_name``, ``check_name``, the failure count ``n`` and the
    master's row count ``n_rows``.
    """
    if checks is None:
        null_checks = missing_checks(masters.drop(*by).columns)
        all_checks = null_checks + depth_checks() + code_checks() + gap_checks()
        checks = [check for check in all_checks if check.column in masters.columns]
    check_results = (
        F.struct(
            F.lit(check_no).alias("check_no"),
            F.lit(check.column).alias("column_name"),
            F.lit(check.name).alias("check_name"),
            F.count_if(check.fails).alias("n"),
        )
        for check_no, check in enumerate(checks, start=1)
    )
    counts = masters.groupBy(*by).agg(
        F.array(*check_results).alias("lines"), F.count("*").alias("n_rows")
    )
    return counts.select(*by, F.inline("lines"), "n_rows")


def audit_masters(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run the 23 default checks of :func:`run_audit` on the twelve master columns only."""
    return run_audit(df.select(*by, *MASTER_COLUMNS), by)


def violations(drafts: DataFrame) -> DataFrame:
    """Return one row per draft row, column and violated rule, with the offending ``value``.

    A null alone is not a violation, but a duplicate code within a draft is.
    """
    duplicate_codes = (
        drafts.groupBy("draft_id", "hs_code")
        .agg((F.count("hs_code") > 1).alias("is_repeated"))
        .filter("is_repeated")
    )
    checks = depth_checks() + code_checks() + gap_checks()
    checks.append(Check("repeated_code", "hs_code", F.col("is_repeated")))
    failures = (
        F.when(
            check.fails,
            F.struct(
                F.lit(check.column).alias("column_name"),
                F.lit(check.rule).alias("rule"),
                F.col(check.column).alias("value"),
            ),
        )
        for check in checks
    )
    return drafts.join(stage(duplicate_codes), ["draft_id", "hs_code"], "left").select(
        "draft_id", "row_no", F.inline(F.array_compact(F.array(*failures)))
    )
