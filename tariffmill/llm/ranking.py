"""Top-k rows per group, robust to heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(
    df: DataFrame, key: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per ``key`` with a 1-based ``rank``. ``order_by`` must not tie.

    Each group is salted across the shuffle partitions and reduced to its top ``k`` per salt, so
    only those candidates reach the final ranking.
    """

    def top_k_by(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)

    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(n_salts))
    return top_k_by(top_k_by(df, key, salt), key)
