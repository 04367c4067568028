"""Reconcile landed amounts with the facts by tracing them through each rule of the load.

Amounts are never joined to quantities here. Each cell's rows are counted once, and each rule is
applied as a multiplier on those counts. This makes the last stage an independent check of the
stored facts, and avoids join fan-out on cells with many duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmill.functions.codes import has_product_length
from tariffmill.functions.measures import AMOUNT, whole_number
from tariffmill.functions.periods import time_code
from tariffmill.joins import join_null_safe
from tariffmill.operators.catalog import get_listed_datasets, measure_codes
from tariffmill.operators.facts import PRODUCT_KEY, Lookups, select_master_labels
from tariffmill.operators.pairing import PAIRING_KEY, filter_pairable
from tariffmill.schemas import DATASET_PERIOD_KEY
from tariffmill.workspace import stage

LAST_STAGE = "published"


def trace_amounts(observations: DataFrame, lookups: Lookups) -> DataFrame:
    """Compute ``n_rows`` and ``amount`` after each ``stage``, per dataset and month with amounts.

    ``rows_change`` and ``amount_change`` are the deltas from the previous stage. A value that is
    not a whole number counts as a row but does not contribute to the amount.
    """
    totals_by_measure = {
        measure: {
            stage_name: F.zeroifnull(F.sum(remaining))
            for stage_name, remaining in _build_stage_measures(measure).items()
        }
        for measure in ("n_rows", "amount")
    }
    stage_structs, previous_stage = [], None
    for stage_no, stage_name in enumerate(totals_by_measure["amount"], start=1):
        fields = {"stage_no": F.lit(stage_no), "stage": F.lit(stage_name)}
        fields |= {
            measure: totals[stage_name] for measure, totals in totals_by_measure.items()
        }
        for delta_col, totals in zip(
            ("rows_change", "amount_change"), totals_by_measure.values()
        ):
            fields[delta_col] = totals[stage_name] - totals.get(
                previous_stage, F.lit(None).cast("bigint")
            )
        stage_structs.append(
            F.struct(*(value.alias(column) for column, value in fields.items()))
        )
        previous_stage = stage_name
    cells_by_period = _cells(observations, lookups).groupBy(*DATASET_PERIOD_KEY)
    return cells_by_period.agg(F.array(*stage_structs).alias("lines")).select(
        *DATASET_PERIOD_KEY, F.inline("lines")
    )


def find_discrepancies(stage_totals: DataFrame, facts: DataFrame) -> DataFrame:
    """Return datasets and months whose ``facts`` differ from the last :func:`trace_amounts` stage."""
    expected = stage_totals.filter(F.col("stage") == LAST_STAGE).select(
        *DATASET_PERIOD_KEY, "n_rows", "amount"
    )
    actual = facts.groupBy(*DATASET_PERIOD_KEY).agg(
        F.count("*").alias("stored_rows"),
        F.sum(whole_number(F.col("amount"))).alias("stored_amount"),
    )
    comparison = expected.join(actual, list(DATASET_PERIOD_KEY), "full").fillna(0)
    return comparison.filter("n_rows != stored_rows or amount != stored_amount")


def _build_stage_measures(measure: str) -> dict[str, Column]:
    """Map each stage to an expression for a cell's row count or amount after that stage."""
    landed = F.col(f"landed_{measure}")
    in_period = F.when(F.col("is_listed"), F.col(f"in_period_{measure}"))
    product = F.when(has_product_length(F.col("hs_code")), in_period)
    paired = product * F.col("n_quantities")
    labelled = paired * F.coalesce("n_listings", F.lit(1))
    return {
        "landed": landed,
        "listed": F.when(F.col("is_listed"), landed),
        "in_period": in_period,
        "product": product,
        "matched": F.when(F.col("n_quantities") > 0, product),
        "paired": paired,
        "labelled": labelled,
        LAST_STAGE: labelled * F.coalesce("n_regions", F.lit(1)),
    }


def _cells(observations: DataFrame, lookups: Lookups) -> DataFrame:
    """Return each cell that has an amount, with its counts, sums and number of lookup matches."""
    requested_codes = (
        measure_codes(lookups.month_codes)
        .distinct()
        .withColumn("is_asked", F.lit(True))
    )
    is_in_period = F.col("is_asked") & (
        F.col("time_code") == time_code(F.col("period_year"))
    )
    is_amount = F.col("measure") == AMOUNT
    value = whole_number(F.col("value"))
    cells = (
        filter_pairable(observations)
        .join(stage(requested_codes), ["period_month", "cat02_code"], "left")
        .groupBy(*DATASET_PERIOD_KEY, *PAIRING_KEY)
        .agg(
            F.count_if(is_amount).alias("landed_n_rows"),
            F.sum(F.when(is_amount, value)).alias("landed_amount"),
            F.count_if(is_amount & is_in_period).alias("in_period_n_rows"),
            F.sum(F.when(is_amount & is_in_period, value)).alias("in_period_amount"),
            F.count_if(~is_amount & is_in_period).alias("n_quantities"),
        )
        .filter(F.col("landed_n_rows") > 0)
    )
    listed_datasets = get_listed_datasets(lookups.catalog, lookups.category).withColumn(
        "is_listed", F.lit(True)
    )
    labels_by_product = select_master_labels(lookups.masters).groupBy(PRODUCT_KEY)
    region_counts = lookups.countries.groupBy("country").agg(
        F.count("*").alias("n_regions")
    )
    cells = cells.join(stage(listed_datasets), ["dataset_id", "period_year"], "left")
    cells = cells.join(
        stage(labels_by_product.agg(F.count("*").alias("n_listings"))),
        PRODUCT_KEY,
        "left",
    )
    return join_null_safe(cells, region_counts, ["country"], "left")
