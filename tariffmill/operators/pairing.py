"""Join each amount to the second quantity of the same cell.

Join keys are compared exactly and null-safely. Unmatched rows are dropped, and a cell with several
amounts or quantities produces their Cartesian product.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmill.functions.measures import (
    AMOUNT,
    SECOND_QUANTITY,
    extract_country_name,
    extract_measure,
    extract_month,
)
from tariffmill.joins import join_null_safe
from tariffmill.schemas import DATASET_PERIOD_KEY
from tariffmill.workspace import stage

# Join key that identifies a cell within one dataset and period.
PAIRING_KEY = ("hs_code", "month", "customs", "country", "year")

# Salt column that spreads the pairs of a skewed cell evenly. It is 0 for all other pairs.
SHARD_COLUMN = "shard"

# A cell is skewed if it has at least MIN_SAMPLED_ROWS rows in a SAMPLE_FRACTION sample.
SAMPLE_FRACTION = 0.001
MIN_SAMPLED_ROWS = 5
MAX_SALT_BUCKETS = 4096

_SALT_COLUMNS = ("_amount_slice", "_quantity_slice")


def split_labels(observations: DataFrame) -> DataFrame:
    """Parse ``month`` and ``measure`` from the measure label and reduce ``country`` to its name."""
    label = F.col("measure_label")
    return observations.withColumns(
        {
            "month": extract_month(label),
            "measure": extract_measure(label),
            "country": extract_country_name(F.col("country")),
        }
    )


def filter_pairable(observations: DataFrame) -> DataFrame:
    """Split the labels and keep only amounts and second quantities."""
    return split_labels(observations).filter(
        F.col("measure").isin(AMOUNT, SECOND_QUANTITY)
    )


def split_measures(
    observations: DataFrame, extra_columns: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the amounts, with their unit and ``extra_columns``, and the second quantities."""
    rows = split_labels(observations)
    join_key = (*DATASET_PERIOD_KEY, *PAIRING_KEY)
    amounts = rows.filter(F.col("measure") == AMOUNT).select(
        *join_key,
        *extra_columns,
        F.col("value").alias("amount"),
        F.col("unit").alias("amount_unit"),
    )
    quantities = rows.filter(F.col("measure") == SECOND_QUANTITY).select(
        *join_key, F.col("value").alias("quantity")
    )
    return amounts, quantities


def cell_hash() -> Column:
    """Return a 64-bit hash of the row's cell key. Labels must already be split."""
    return F.xxhash64(*DATASET_PERIOD_KEY, *PAIRING_KEY, *map(F.isnull, PAIRING_KEY))


def find_skewed_cells(observations: DataFrame, are_split: bool = False) -> DataFrame:
    """Find cells with thousands of rows (e.g. duplicates) and the salt bucket count for each side.

    Duplicates compress so well that Spark's skew join, which measures bytes, misses them. The
    sample only affects how the work is partitioned, not the join result.
    """
    sample = observations.sample(SAMPLE_FRACTION, seed=0)
    bucket_counts = (
        F.least(
            F.count_if(F.col("measure") == measure) + 1, F.lit(MAX_SALT_BUCKETS)
        ).alias(f"{name}s")
        for measure, name in zip((AMOUNT, SECOND_QUANTITY), _SALT_COLUMNS)
    )
    return (
        (sample if are_split else filter_pairable(sample))
        .groupBy(cell_hash().alias("_cell"))
        .agg(F.count("*").alias("n_sampled"), *bucket_counts)
        .filter(F.col("n_sampled") >= MIN_SAMPLED_ROWS)
    )


def join_amounts_to_quantities(
    amounts: DataFrame, quantities: DataFrame, skewed_cells: DataFrame
) -> DataFrame:
    """Join amounts to the quantities of their cell, adding :data:`SHARD_COLUMN`.

    Both sides grow with the data, so neither is broadcast. Joining on the full cell key spreads a
    high-volume product or country over all tasks. For cells from :func:`find_skewed_cells`, both
    sides are salted, and each pair of salt buckets gets its own join key.
    """
    if skewed_cells.isEmpty():
        return _sort_merge_join(amounts, quantities).withColumn(SHARD_COLUMN, F.lit(0))

    skewed_cells = stage(skewed_cells)
    is_skewed = cell_hash() == F.col("_cell")
    shard = F.col(_SALT_COLUMNS[0]) * MAX_SALT_BUCKETS + F.col(_SALT_COLUMNS[1])

    def add_salt(rows: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        salt = F.monotonically_increasing_id() % F.col(f"{salt_col}s")
        # Duplicates differ only by position. Staging keeps the salt stable across task retries.
        salted = stage(rows.join(skewed_cells, is_skewed).withColumn(salt_col, salt))
        replicated = salted.withColumn(
            other_salt_col,
            F.explode(F.sequence(F.lit(0), F.col(f"{other_salt_col}s") - 1)),
        )
        non_skewed = rows.join(skewed_cells, is_skewed, "left_anti").withColumn(
            SHARD_COLUMN, F.lit(0)
        )
        return non_skewed.unionByName(
            replicated.select(*rows.columns, shard.alias(SHARD_COLUMN))
        )

    return _sort_merge_join(
        add_salt(amounts, *_SALT_COLUMNS),
        add_salt(quantities, *_SALT_COLUMNS[::-1]),
        SHARD_COLUMN,
    )


def pair_measures(
    observations: DataFrame, skewed_cells: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per pair of amount and second quantity in the same cell."""
    return join_amounts_to_quantities(
        *split_measures(observations, extra_columns), skewed_cells
    )


def _sort_merge_join(
    amounts: DataFrame, quantities: DataFrame, *extra_keys: str
) -> DataFrame:
    return join_null_safe(
        amounts,
        quantities.hint("merge"),
        PAIRING_KEY,
        non_null_keys=(*DATASET_PERIOD_KEY, *extra_keys),
    )
