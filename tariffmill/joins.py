"""Join helpers.

No join in this package uses a broadcast hint. Spark broadcasts a side only when its measured size
is under the session's threshold, and otherwise shuffles and splits skewed partitions (AQE skew
join). Skew handling only applies when both sides come directly from a shuffle, so an aggregate is
staged before it is joined back to rows with skewed keys. A null-safe join does not need staging,
because it always reshuffles both sides.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    non_null_keys: Sequence[str] = (),
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns.

    ``non_null_keys`` are additional join keys, compared with plain equality, which is cheaper.
    """
    right_aliases = {key: f"_right_{key}" for key in (*non_null_keys, *keys)}
    conditions = [F.col(key) == F.col(right_aliases[key]) for key in non_null_keys]
    conditions += [F.col(key).eqNullSafe(F.col(right_aliases[key])) for key in keys]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_salted(
    df: DataFrame, lookup: DataFrame, key: str, *, salt_by: str
) -> DataFrame:
    """Inner join a skewed ``df`` to a ``lookup`` with one row per ``key``, using key salting.

    Each key's rows are spread across the shuffle partitions by hashing ``salt_by``, such as a row
    ID, and its lookup row is replicated only for the salt values that occur. Unlike Spark's skew
    join, this does not rely on partition size in bytes, which understates skew when duplicate
    values compress well. ``df`` is scanned twice.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(n_salts)))
    salted_lookup = (
        salted.select(key, "_salt").distinct().join(lookup.hint("merge"), key)
    )
    return salted.join(salted_lookup.hint("merge"), [key, "_salt"]).drop("_salt")
