"""Build trade facts: amount and quantity pairs enriched with the product hierarchy and region.

Values are kept as the published strings. Strings are compared exactly, joins are null-safe, and
a duplicate key on either side of a join fans out the facts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffmill.functions.codes import has_product_length
from tariffmill.functions.measures import AMOUNT, whole_number
from tariffmill.functions.periods import month_index_to_date, month_index
from tariffmill.functions.text import blank_to_null
from tariffmill.joins import join_null_safe
from tariffmill.operators.catalog import PRODUCT_CATEGORY, filter_requested
from tariffmill.operators.pairing import (
    SHARD_COLUMN,
    cell_hash,
    find_skewed_cells,
    pair_measures,
    filter_pairable,
)
from tariffmill.schemas import (
    CHAPTER_LABELS,
    DATASET_PERIOD_KEY,
    FACT_COLUMNS,
    LEVELS,
    PERIOD_KEY,
)
from tariffmill.sources.inputs import Inputs

# The fact columns that come from the master.
MASTER_LABELS = (*CHAPTER_LABELS, *LEVELS, "quantity_unit")

PRODUCT_KEY = ["period_year", "hs_code"]


@dataclass(frozen=True)
class Lookups:
    """Lookup tables used to filter and enrich facts."""

    catalog: DataFrame
    month_codes: DataFrame
    masters: DataFrame
    countries: DataFrame
    category: str = PRODUCT_CATEGORY

    @classmethod
    def read(
        cls,
        inputs: Inputs,
        category: str = PRODUCT_CATEGORY,
        masters: DataFrame | None = None,
    ) -> Self:
        """Read the lookups from a data folder, using its stored masters unless others are given."""
        masters = inputs.masters() if masters is None else masters
        return cls(
            inputs.catalog(),
            inputs.month_codes(),
            masters,
            inputs.countries(),
            category,
        )


def filter_product_observations(observations: DataFrame, lookups: Lookups) -> DataFrame:
    """Keep the requested product-level observations, excluding subtotals."""
    products = observations.filter(has_product_length(F.col("hs_code")))
    return filter_requested(
        products, lookups.catalog, lookups.month_codes, lookups.category
    )


def select_master_labels(masters: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select master keys and labels under their fact names, with ``''`` labels as null, plus ``keep``."""
    renamed = masters.withColumnsRenamed(
        {"edition_year": "period_year", "unit2": "quantity_unit"}
    )
    labels = (blank_to_null(F.col(name)).alias(name) for name in MASTER_LABELS)
    return renamed.select(*PRODUCT_KEY, *labels, *keep)


def add_hierarchy(
    df: DataFrame, masters: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Add the :func:`select_master_labels` columns from the master for each row's year."""
    return df.join(select_master_labels(masters, keep), PRODUCT_KEY, "left")


def add_region(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``region`` by looking up the ``country`` name in ``countries``."""
    return join_null_safe(
        df, countries.select("country", "region"), ["country"], "left"
    )


def enrich_pairs(
    pairs: DataFrame, lookups: Lookups, extra_master_columns: Sequence[str] = ()
) -> DataFrame:
    """Enrich pairs into facts. Rows with unmatched codes or countries are kept, with nulls.

    The fact columns come first, then any extra columns of ``pairs``, then ``extra_master_columns``.
    """
    columns = [*DATASET_PERIOD_KEY, *FACT_COLUMNS]
    facts = add_hierarchy(
        add_region(pairs, lookups.countries), lookups.masters, extra_master_columns
    )
    return facts.select(
        *columns, *pairs.drop(*columns, SHARD_COLUMN).columns, *extra_master_columns
    )


def product_pairs(
    observations: DataFrame, lookups: Lookups, keep: Sequence[str] = ()
) -> DataFrame:
    """Pair product amounts with quantities. Shuffle or stage these, as facts are much larger."""
    products = filter_product_observations(observations, lookups)
    return pair_measures(products, find_skewed_cells(observations), keep)


def get_paired_cell_periods(observations: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the period of each cell that produces facts, shuffling only a hash of the cell key."""
    is_amount = F.col("measure") == AMOUNT
    return (
        filter_pairable(filter_product_observations(observations, lookups))
        .groupBy(*PERIOD_KEY, cell_hash())
        .agg((F.bool_or(is_amount) & F.bool_or(~is_amount)).alias("has_both"))
        .filter("has_both")
        .select(*PERIOD_KEY)
    )


def build_facts(
    observations: DataFrame, lookups: Lookups, keep: Sequence[str] = ()
) -> DataFrame:
    """Build facts for all periods in one plan. Only the pairing shuffles, before enrichment."""
    return enrich_pairs(product_pairs(observations, lookups, keep), lookups)


def cast_fact_types(facts: DataFrame) -> DataFrame:
    """Cast facts to date and numeric types. Values that are not whole numbers become null."""
    amount = whole_number(F.col("amount"))
    quantity = whole_number(F.col("quantity"))
    return facts.select(
        "dataset_id",
        month_index_to_date(month_index()).alias("month_start"),
        "region",
        "country",
        "customs",
        "hs_code",
        amount.alias("amount"),
        "amount_unit",
        quantity.alias("quantity"),
        "quantity_unit",
        (amount.isNotNull() & quantity.isNotNull()).alias("is_clean"),
        *PERIOD_KEY,
    )


def unreadable_values(facts: DataFrame) -> DataFrame:
    """Return the raw ``text`` of each amount or quantity that :func:`cast_fact_types` nulls."""
    cell_key = [*DATASET_PERIOD_KEY, "hs_code", "customs", "country"]
    values = facts.unpivot(cell_key, ["amount", "quantity"], "measure", "text")
    return values.filter(whole_number(F.col("text")).isNull())
