"""Stratified sampling of amounts and HyperLogLog sketches for counting distinct flows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffmill.analytics.amounts import FLOW_KEYS

STRATUM_KEYS = ["period_year", "chapter"]

# 2**14 registers: about 16 kB per sketch, and a standard error under 1%.
SKETCH_PRECISION = 14


def stratified_sample(amounts: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct observations from each year and chapter.

    The rows with the lowest seeded hash are selected, so the sample is deterministic regardless of
    storage layout or task retries. ``weight`` is the number of rows each sampled row represents.
    """
    population = amounts.select("obs_id", *STRATUM_KEYS, "amount").distinct()
    # Spark also applies the rank limit before the shuffle, so window partitions stay small.
    hash_window = Window.partitionBy(*STRATUM_KEYS).orderBy(
        F.xxhash64(F.lit(seed), "obs_id"), "obs_id"
    )
    sampled = population.withColumn("draw", F.row_number().over(hash_window)).filter(
        F.col("draw") <= sample_size
    )
    weight = F.count("*") / F.least(F.count("*"), F.lit(sample_size))
    weights = population.groupBy(*STRATUM_KEYS).agg(weight.alias("weight"))
    return sampled.join(weights, STRATUM_KEYS).select(*population.columns, "weight")


def flow_sketches(amounts: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog ``sketch`` of the flows per year and chapter."""
    # xxhash64 skips nulls, so null flags are needed to distinguish a null office from a null country.
    flow_hash = F.xxhash64(*FLOW_KEYS, *(F.isnull(key) for key in FLOW_KEYS))
    return amounts.groupBy(*STRATUM_KEYS).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(flow_hash, SKETCH_PRECISION).alias("sketch"),
    )


def estimate_distinct_flows(sketches: DataFrame) -> DataFrame:
    """Estimate distinct flows by merging :func:`flow_sketches` over a cube of year and chapter."""
    return sketches.cube(*STRATUM_KEYS).agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_flows"),
    )
