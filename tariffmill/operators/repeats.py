"""Deduplicate rows without shuffling those that are already unique.

Only one integer key per row is shuffled to find the duplicate keys. A Bloom filter of those keys
then splits the rows during the scan. It has false positives but no false negatives, so results are
exact. With tens of millions of duplicates it saturates, and more rows fall back to a regular shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmill.operators.bloom import bloom_might_contain
from tariffmill.workspace import stage


def split_duplicate_candidates(
    rows: DataFrame, key: Column
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose integer ``key`` is definitely unique and possible duplicates.

    Null keys are treated as equal. ``rows`` is scanned three times and must be deterministic.
    """
    key = F.zeroifnull(key)
    duplicate_keys = rows.groupBy(key.alias("key")).count().filter(F.col("count") > 1)
    is_candidate = bloom_might_contain(key, duplicate_keys.select("key"))
    return rows.filter(~is_candidate), rows.filter(is_candidate)


def deduplicate_rows(
    rows: DataFrame, id_column: str, *, is_reused: bool = False
) -> DataFrame:
    """Return ``rows.distinct()``, optimized for an integer ``id_column`` that is mostly unique.

    With ``is_reused``, the deduplicated candidates are staged, so each use scans ``rows`` only once.
    """
    unique_rows, candidates = split_duplicate_candidates(rows, F.col(id_column))
    deduplicated = candidates.distinct()
    return unique_rows.unionByName(stage(deduplicated) if is_reused else deduplicated)
