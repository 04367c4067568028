"""Derive the statistics to load from manually maintained reference lists, and validate the lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmill.functions.periods import time_code
from tariffmill.functions.text import WHITE_SPACE, is_full_match
from tariffmill.schemas import DATASET_PERIOD_KEY

# Catalog category for statistics by product code.
PRODUCT_CATEGORY = "HS"

MONTHS = range(1, 13)


def catalog_year() -> Column:
    """Parse ``year`` as an integer; null unless it is four ASCII digits after trimming spaces."""
    year = F.trim("year")
    return F.when(is_full_match(year, "[0-9]{4}"), year.try_cast("int"))


def get_listed_datasets(
    catalog: DataFrame, category: str = PRODUCT_CATEGORY
) -> DataFrame:
    """Return distinct ``dataset_id`` and ``period_year`` pairs with exactly this ``category``."""
    return _select_catalog_entries(catalog, category).distinct()


def get_listed_periods(
    catalog: DataFrame, category: str = PRODUCT_CATEGORY
) -> DataFrame:
    """Expand :func:`get_listed_datasets` to one row per ``period_month`` of the year."""
    months = F.explode(F.lit(list(MONTHS)))
    return get_listed_datasets(catalog, category).withColumn("period_month", months)


def find_invalid_entries(catalog: DataFrame) -> DataFrame:
    """Return catalog rows with a null dataset id or an unparseable year, each with a ``reason``."""
    reason = F.when(F.col("dataset_id").isNull(), "no id").when(
        catalog_year().isNull(), "unreadable year"
    )
    return catalog.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def measure_codes(month_codes: DataFrame) -> DataFrame:
    """Explode the measure code lists to one row per ``period_month`` and ``cat02_code``."""
    return month_codes.select(
        F.col("month_key").try_cast("int").alias("period_month"),
        F.explode(F.split("measure_codes", ",")).alias("cat02_code"),
    )


def build_requests(
    catalog: DataFrame, month_codes: DataFrame, category: str = PRODUCT_CATEGORY
) -> DataFrame:
    """Return one service request per dataset, period and measure code, with its ``time_code``."""
    combinations = get_listed_periods(catalog, category).join(
        measure_codes(month_codes), "period_month"
    )
    code = time_code(F.col("period_year"))
    return combinations.select(
        *DATASET_PERIOD_KEY, "cat02_code", code.alias("time_code")
    )


def filter_requested(
    observations: DataFrame,
    catalog: DataFrame,
    month_codes: DataFrame,
    category: str = PRODUCT_CATEGORY,
) -> DataFrame:
    """Keep the observations that match a request from :func:`build_requests`.

    The two lists are semi-joined separately because each is far smaller than their cross product.
    """
    return (
        observations.filter(F.col("time_code") == time_code(F.col("period_year")))
        .join(measure_codes(month_codes), ["period_month", "cat02_code"], "left_semi")
        .join(
            _select_catalog_entries(catalog, category),
            ["dataset_id", "period_year"],
            "left_semi",
        )
    )


def validate_reference_lists(
    chapters: DataFrame, catalog: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return one row per list, problem and entry, with the number of affected rows."""
    bad_year = F.col("year").isNotNull() & catalog_year().isNull()
    return (
        _count_problems(chapters, "chapters", "chapter_no")
        .unionByName(
            _count_problems(catalog, "dataset_catalog", "dataset_id", bad_year=bad_year)
        )
        .unionByName(_count_problems(countries, "countries", "country"))
    )


def _select_catalog_entries(catalog: DataFrame, category: str) -> DataFrame:
    entries = catalog.filter(F.col("category") == category)
    return entries.select("dataset_id", catalog_year().alias("period_year")).dropna()


def _count_problems(
    df: DataFrame, list_name: str, key: str, **extra_checks: Column
) -> DataFrame:
    key_col = F.col(key)
    null_flags = F.array(*(F.col(column).isNull() for column in df.drop(key).columns))
    checks = {
        "no_key": key_col.isNull(),
        "padded": key_col.rlike(rf"\A{WHITE_SPACE}|{WHITE_SPACE}\z"),
        "incomplete": F.array_contains(null_flags, True),
        **extra_checks,
    }
    counts = df.groupBy(key_col.alias("entry")).agg(
        F.when(F.count(key_col) > 1, F.count(key_col)).alias("repeated"),
        *(
            F.count_if(condition).alias(problem)
            for problem, condition in checks.items()
        ),
    )
    return (
        counts.unpivot("entry", None, "problem", "n_rows")
        .filter(F.col("n_rows") > 0)
        .select(F.lit(list_name).alias("list_name"), "problem", "entry", "n_rows")
    )
