"""Data quality checks for malformed, unpaired, unknown or inconsistent landed observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmill.functions.codes import CODE_LENGTH, heading_of, is_ascii_code
from tariffmill.functions.measures import (
    AMOUNT,
    FIRST_QUANTITY,
    SECOND_QUANTITY,
    extract_country_name,
    is_whole_number,
    is_requested_month_measure,
)
from tariffmill.functions.periods import time_code
from tariffmill.functions.text import (
    is_true,
    is_full_match,
    true_condition_names,
    nfkc,
    strip,
    without_white_space,
)
from tariffmill.joins import join_null_safe
from tariffmill.operators.hierarchy import HEADING_LENGTH
from tariffmill.operators.matching import join_within_edit_distance
from tariffmill.operators.pairing import PAIRING_KEY, filter_pairable
from tariffmill.operators.repeats import split_duplicate_candidates
from tariffmill.schemas import DATASET_PERIOD_KEY
from tariffmill.workspace import stage

MAX_EDIT_DISTANCE = 2


def validate(observations: DataFrame) -> DataFrame:
    """Deduplicate observations, adding ``n_copies`` and any rejection ``reasons``."""
    unique_rows, candidates = split_duplicate_candidates(observations, F.col("obs_id"))
    counted = candidates.groupBy(*candidates.columns).agg(
        F.count("*").alias("n_copies")
    )
    deduplicated = unique_rows.withColumn(
        "n_copies", F.lit(1).cast("bigint")
    ).unionByName(counted)
    return deduplicated.withColumn("reasons", failed_checks())


def failed_checks() -> Column:
    """Return the names of the checks that an observation fails, in definition order."""
    checks = {
        "code": is_ascii_code(F.col("hs_code")),
        "measure": is_requested_month_measure(AMOUNT, FIRST_QUANTITY, SECOND_QUANTITY),
        "year": F.col("time_code") == time_code(F.col("period_year")),
        "customs": F.col("customs") != "",
        "country": extract_country_name(F.col("country")) != "",
        "value": is_whole_number(F.col("value")),
    }
    return true_condition_names(
        {name: ~is_true(condition) for name, condition in checks.items()}
    )


def repair_formatting(rejected: DataFrame, masters: DataFrame) -> DataFrame:
    """Fix formatting errors in codes and values, and recompute the rejection ``reasons``.

    Both are NFKC-normalized and trimmed, and thousands separators are removed from values. A code's
    missing leading zero is restored if that year's master lists the result. ``old_hs_code`` and
    ``old_value`` keep the original strings.
    """
    code, value = F.col("hs_code"), F.col("value")
    normalized = rejected.withColumns(
        {"old_hs_code": code, "old_value": value}
    ).withColumns({"hs_code": strip(nfkc(code)), "value": strip(nfkc(value))})
    leading_zero_lookup = masters.filter(is_full_match(code, "0[0-9]{8}")).select(
        F.col("edition_year").alias("period_year"),
        F.substr(code, F.lit(2)).alias("hs_code"),
        code.alias("listed"),
    )
    without_commas = F.when(
        is_full_match(value, "[0-9]{1,3}(?:,[0-9]{3})++"), F.replace(value, F.lit(","))
    )
    return (
        normalized.join(
            leading_zero_lookup.distinct(), ["period_year", "hs_code"], "left"
        )
        .withColumns(
            {
                "hs_code": F.coalesce("listed", code),
                "value": without_commas.otherwise(value),
            }
        )
        .withColumn("reasons", failed_checks())
        .select(*normalized.columns)
    )


def find_pairing_problems(observations: DataFrame) -> DataFrame:
    """Return the join keys that do not have exactly one amount and one second quantity."""
    n_amounts = F.col("n_amounts")
    n_quantities = F.col("n_quantities")
    problem = (
        F.when(n_quantities == 0, "no_quantity")
        .when(n_amounts == 0, "no_amount")
        .otherwise("multiplied")
    )
    return (
        filter_pairable(observations)
        .groupBy(*DATASET_PERIOD_KEY, *PAIRING_KEY)
        .agg(
            F.count_if(F.col("measure") == AMOUNT).alias("n_amounts"),
            F.count_if(F.col("measure") == SECOND_QUANTITY).alias("n_quantities"),
        )
        .withColumns({"n_pairs": n_amounts * n_quantities, "problem": problem})
        .filter(F.col("n_pairs") != 1)
    )


def find_unknown_codes(amounts: DataFrame, masters: DataFrame) -> DataFrame:
    """Total the trade for codes not in their year's master; add the nearest editions with them."""
    trade_totals = amounts.groupBy("period_year", "hs_code").agg(
        F.count("*").alias("n_rows"), F.sum("amount").alias("amount")
    )
    editions = masters.groupBy("hs_code").agg(
        F.collect_set("edition_year").alias("editions")
    )
    year = F.col("period_year")
    return (
        trade_totals.join(editions, "hs_code", "left")
        .filter(~is_true(F.array_contains("editions", year)))
        .select(
            *trade_totals.columns,
            F.array_max(F.filter("editions", lambda edition: edition < year)).alias(
                "last_listed"
            ),
            F.array_min(F.filter("editions", lambda edition: edition > year)).alias(
                "next_listed"
            ),
        )
    )


def find_unit_mismatches(observations: DataFrame, masters: DataFrame) -> DataFrame:
    """Find second quantities whose reported unit differs from the unit in that year's master.

    Returns one row per year, code, ``reported_unit`` and ``master_unit``. A missing unit on either
    side does not count as a mismatch.
    """
    product_key = ["period_year", "hs_code"]
    reported_units = (
        observations.filter(
            is_requested_month_measure(SECOND_QUANTITY) & (F.col("unit") != "")
        )
        .groupBy(*product_key, F.col("unit").alias("reported_unit"))
        .agg(F.count("*").alias("n_rows"))
    )
    master_units = masters.filter(F.col("unit2") != "").select(
        "edition_year", "hs_code", "unit2"
    )
    return (
        reported_units.join(
            master_units.distinct().toDF(*product_key, "master_unit"), product_key
        )
        .filter(F.col("reported_unit") != F.col("master_unit"))
        .select(*product_key, "reported_unit", "master_unit", "n_rows")
    )


def find_unmapped_countries(
    observations: DataFrame, countries: DataFrame, max_distance: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Find destinations not in ``countries``, with the closest match within ``max_distance``.

    The edit distance ignores character width and whitespace.
    """
    label_counts = observations.groupBy("country").agg(F.count("*").alias("n_rows"))
    name_counts = label_counts.groupBy(
        extract_country_name(F.col("country")).alias("country")
    ).agg(F.sum("n_rows").alias("n_rows"))
    known_names = countries.select("country").dropna().distinct()
    normalized_name = without_white_space(nfkc(F.col("country")))
    unmapped = name_counts.dropna().join(known_names, "country", "left_anti")
    unmapped = stage(unmapped.withColumn("spelling", normalized_name))
    candidates = known_names.select(
        F.col("country").alias("suggestion"), normalized_name.alias("known_spelling")
    )
    best_matches = (
        join_within_edit_distance(
            unmapped, "spelling", candidates, "known_spelling", max_distance
        )
        .groupBy("country")
        .agg(F.min(F.struct("distance", "suggestion")).alias("nearest"))
    )
    return unmapped.join(best_matches, "country", "left").select(
        "country", "n_rows", "nearest.suggestion", "nearest.distance"
    )


def compare_subtotals(observations: DataFrame) -> DataFrame:
    """Reconcile each heading subtotal against the sum of its product amounts."""
    heading_key = (*DATASET_PERIOD_KEY, "heading")
    dimensions = ("time_code", "customs", "country")
    amounts = observations.filter(
        is_requested_month_measure(AMOUNT) & is_whole_number(F.col("value"))
    )

    def filter_by_code_length(length: int) -> DataFrame:
        rows = amounts.filter(F.length("hs_code") == length)
        return rows.withColumn("heading", heading_of("hs_code")).select(
            "obs_id",
            *heading_key,
            *dimensions,
            F.xxhash64(*heading_key, *dimensions).alias("key_hash"),
            F.col("value").try_cast("bigint").alias("value"),
        )

    subtotals = stage(filter_by_code_length(HEADING_LENGTH).distinct())
    # Few products have a subtotal, so semi-joining first keeps the later shuffles small.
    details = (
        filter_by_code_length(CODE_LENGTH)
        .join(subtotals, "key_hash", "left_semi")
        .distinct()
        .groupBy(*heading_key, *dimensions)
        .agg(F.count("*").alias("n_details"), F.sum("value").alias("detail_sum"))
    )
    return (
        join_null_safe(
            subtotals, details, dimensions, "left", non_null_keys=heading_key
        )
        .fillna(0, ["n_details", "detail_sum"])
        .select(
            "obs_id",
            "heading",
            F.col("value").alias("subtotal"),
            "n_details",
            "detail_sum",
        )
        .withColumn("difference", F.col("subtotal") - F.col("detail_sum"))
    )
