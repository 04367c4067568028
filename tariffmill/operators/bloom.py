"""Prefilter large rows by id during the scan with a blocked Bloom filter (Putze et al., 2007).

Once the id set is too large to broadcast, a semi-join shuffles every page, matching or not. This
filter has a bounded size and drops nearly all non-matching rows in the scan. Parse the remaining
rows, then join the smaller result to the ids to remove false positives.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Caps the filter at 32 MB. The false positive rate climbs beyond ten million ids.
MAX_WORDS = 1 << 22
NUM_HASH_BITS = 5


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, max_words: int = MAX_WORDS
) -> DataFrame:
    """Keep rows whose integer ``key`` is in ``keys_df``, without shuffling ``df``.

    The result may include a few false positives.
    """
    return df.filter(bloom_might_contain(F.col(key), keys_df.select(key), max_words))


def bloom_might_contain(
    value: Column, ids: DataFrame, max_words: int = MAX_WORDS
) -> Column:
    """Test whether the integer ``value`` is in the single-column ``ids``, allowing false positives.

    Each id sets several bits in one of at most ``max_words`` words, which must be a power of two.
    The predicate also checks the min/max range of the ids, which lets Parquet skip row groups.
    """
    key = F.col("id")
    bits = F.bit_or(_bit_mask(key)).alias("bits")
    by_word = ids.toDF("id").dropna().groupBy(_word_index(key, max_words).alias("no"))
    word_stats = by_word.agg(
        bits, F.min(key).alias("first"), F.max(key).alias("last")
    ).toArrow()
    if not len(word_stats):
        return F.lit(False)
    # Fold the filter down for small id sets, which avoids an extra pass to count the ids.
    words = np.zeros(min(1 << len(word_stats).bit_length(), max_words), np.int64)
    np.bitwise_or.at(
        words, word_stats["no"].to_numpy() % len(words), word_stats["bits"].to_numpy()
    )
    table = pa.table({"words": pa.ListArray.from_arrays([0, len(words)], words)})
    word = ids.sparkSession.createDataFrame(table).scalar()[
        _word_index(value, len(words))
    ]
    in_range = value.between(
        pc.min(word_stats["first"]).as_py(), pc.max(word_stats["last"]).as_py()
    )
    return in_range & (word.bitwiseAND(_bit_mask(value)) == _bit_mask(value))


def _word_index(value: Column, n_words: int) -> Column:
    return F.xxhash64(value.cast("bigint")).bitwiseAND(n_words - 1).cast("int")


def _bit_mask(value: Column) -> Column:
    digest = F.xxhash64(value.cast("bigint"))
    positions = (
        F.shiftrightunsigned(digest, 58 - 6 * n).bitwiseAND(63)
        for n in range(NUM_HASH_BITS)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
