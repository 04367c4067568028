"""Jobs that build monthly trade facts from raw responses and publish them as CSV."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmill.functions.urls import DEFAULT_SITE
from tariffmill.operators.catalog import MONTHS, PRODUCT_CATEGORY, get_listed_periods
from tariffmill.operators.crawls import FIRST_CHAPTER, LAST_CHAPTER
from tariffmill.operators.facts import (
    Lookups,
    enrich_pairs,
    filter_product_observations,
)
from tariffmill.operators.pairing import SHARD_COLUMN, find_skewed_cells, pair_measures
from tariffmill.plans.masters import (
    audit_and_publish,
    build_yearly_masters,
    edition_release,
)
from tariffmill.schemas import FACT_SCHEMA, PERIOD_KEY
from tariffmill.session import bounded_tasks
from tariffmill.sinks.delivery import Delivery
from tariffmill.sinks.logs import DEFAULT_LOG_PREFIX, write_report_in_background
from tariffmill.sinks.published import fact_csv_table, master_csv_table
from tariffmill.sinks.tables import Partition, Table, partition_filter, list_partitions
from tariffmill.sources.inputs import Inputs
from tariffmill.stores.cursors import CursorIndex
from tariffmill.stores.facts import save_facts
from tariffmill.stores.progress import (
    FingerprintLog,
    compute_fingerprints,
    compute_month_fingerprints,
)
from tariffmill.workspace import exists, resolve_output_dir, stage


@contextmanager
def current_pairs(
    inputs: Inputs, lookups: Lookups, periods: Collection[Partition], folder: str
) -> Iterator[DataFrame]:
    """Yield materialized measure pairs from each dataset's latest complete pull of ``periods``.

    Updates the index in ``page_cursors/``. While the ``with`` block runs, a background write
    reports empty pulls, pulls with a broken pagination chain and catalog datasets that were never
    fetched to ``unloaded_datasets``.
    """
    in_periods = partition_filter(PERIOD_KEY, periods)
    listed_periods = get_listed_periods(lookups.catalog, lookups.category).filter(
        in_periods
    )
    page_chains, rows, parsed = CursorIndex(inputs, folder).read(periods)
    with write_report_in_background(
        page_chains.unloaded(listed_periods), folder, "unloaded_datasets"
    ):
        pairs = pair_measures(
            filter_product_observations(rows, lookups), find_skewed_cells(parsed)
        )
        # Reapply the filter so Spark can prune the masters for other years.
        yield stage(pairs).filter(in_periods)


def publish_months(
    inputs: Inputs, lookups: Lookups, periods: Collection[Partition], folder: str
) -> DataFrame:
    """Build facts for ``periods`` in one plan; overwrite those partitions of ``monthly_facts/``."""
    with current_pairs(inputs, lookups, periods, folder) as pairs:
        table = fact_csv_table(inputs.spark, f"{folder}/monthly_facts")
        with bounded_tasks(inputs.spark, pairs):
            save_facts(table, pairs, lookups, covering=periods)
    return enrich_pairs(pairs, lookups)


def monthly_trade(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str = PRODUCT_CATEGORY,
    year: int = 2022,
    month: int = 1,
    masters_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build export facts by product, destination and customs office from one month's responses.

    Overwrites only that month's partition of ``monthly_facts/``. If ``masters_dir`` is set, the
    released masters in that directory are used instead of those in ``data_dir``.
    """
    _validate_month(month)
    inputs = Inputs(spark, data_dir)
    lookups = _lookups(inputs, category, masters_dir, [year])
    return publish_months(
        inputs, lookups, [(year, month)], resolve_output_dir(spark, output_dir)
    )


def edition_trade(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str = PRODUCT_CATEGORY,
    year: int = 2022,
    edition_month: int = 1,
    first_chapter: int = FIRST_CHAPTER,
    last_chapter: int = LAST_CHAPTER,
    trade_month: int = 1,
    site: str = DEFAULT_SITE,
    output_dir: str | None = None,
) -> DataFrame:
    """Release an edition as its year's master, then build one month's facts using that master.

    Runs :func:`edition_release` followed by :func:`monthly_trade` with the same ``output_dir``.
    """
    _validate_month(trade_month)
    folder = resolve_output_dir(spark, output_dir)
    chapter_kwargs = {"first_chapter": first_chapter, "last_chapter": last_chapter}
    edition_release(
        spark,
        data_dir,
        year=year,
        month=edition_month,
        **chapter_kwargs,
        site=site,
        output_dir=folder,
    )
    dir_kwargs = {"masters_dir": f"{folder}/hs_masters", "output_dir": folder}
    return monthly_trade(
        spark, data_dir, category=category, year=year, month=trade_month, **dir_kwargs
    )


def trade_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str = PRODUCT_CATEGORY,
    first_year: int = 2017,
    last_year: int = 2022,
    masters_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill every month in a year range in one batch, joining each to its year's master.

    Overwrites only those months' partitions of ``monthly_facts/``. If ``masters_dir`` is set, the
    released masters in that directory are used instead of those in ``data_dir``.
    """
    inputs = Inputs(spark, data_dir)
    periods = _list_month_partitions(first_year, last_year)
    lookups = _lookups(inputs, category, masters_dir, range(first_year, last_year + 1))
    return publish_months(
        inputs, lookups, periods, resolve_output_dir(spark, output_dir)
    )


def trade_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str = PRODUCT_CATEGORY,
    first_year: int = 2017,
    last_year: int = 2022,
    masters_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the facts for a year range to ``delivery/`` as one named CSV file per month.

    Returns the manifest, also written there as ``manifest.csv``, with each file's row count, total
    amount, size and SHA-256 checksum. Rerunning overwrites only the requested years. If a month no
    longer has facts, its file is moved to ``withdrawn/``.
    """
    inputs = Inputs(spark, data_dir)
    periods = _list_month_partitions(first_year, last_year)
    lookups = _lookups(inputs, category, masters_dir, range(first_year, last_year + 1))
    folder = resolve_output_dir(spark, output_dir)
    with current_pairs(inputs, lookups, periods, folder) as pairs:
        facts = enrich_pairs(
            pairs.hint("rebalance", *PERIOD_KEY, SHARD_COLUMN), lookups
        )
        return Delivery(spark, folder).deliver(facts, periods)


def full_rebuild(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str = PRODUCT_CATEGORY,
    site: str = DEFAULT_SITE,
    log_prefix: str = DEFAULT_LOG_PREFIX,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the masters, audits and all monthly facts directly from raw pages and responses.

    The facts use the masters published by this job. Input fingerprints for the masters and for
    each month are stored in ``output_dir``. Rerun with the same directory to resume, or to process
    new data incrementally; completed outputs whose inputs are unchanged are skipped.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    master_log = FingerprintLog(spark, f"{folder}/built_masters", "output string")
    month_log = FingerprintLog(
        spark, f"{folder}/built_months", "period_year int, period_month int"
    )
    fact_table = Table(spark, f"{folder}/rebuilt_facts", FACT_SCHEMA, PERIOD_KEY)

    # Stored fetches are immutable, so fingerprint their ID and timestamp instead of their content.
    sources = (inputs.crawls(), inputs.pages().drop("content"), inputs.chapters())
    fingerprint = F.xxhash64(
        F.lit(site), *(compute_fingerprints(table).scalar() for table in sources)
    )
    fingerprint_df = (
        spark.range(1)
        .select(F.lit("masters"), fingerprint)
        .toDF("output", "fingerprint")
    )
    if not (changed := master_log.changed(fingerprint_df)).isEmpty():
        audit_and_publish(build_yearly_masters(inputs, site), folder, log_prefix)
        master_log.record(changed)

    # The masters are much smaller when staged as Parquet, which may enable a broadcast join.
    masters = stage(master_csv_table(spark, f"{folder}/hs_masters").read())
    lookups = Lookups.read(inputs, category, masters)
    changed = month_log.changed(
        compute_month_fingerprints(inputs.responses().drop("body"), lookups)
    )
    if periods := list_partitions(changed, PERIOD_KEY):
        fact_table.replace(
            publish_months(inputs, lookups, periods, folder), covering=periods
        )
        month_log.record(changed)
    return fact_table.read()


def _list_month_partitions(first_year: int, last_year: int) -> list[Partition]:
    if first_year > last_year:
        raise ValueError(
            f"The years {first_year} to {last_year} are in the wrong order"
        )
    return [
        (year, month) for year in range(first_year, last_year + 1) for month in MONTHS
    ]


def _validate_month(month: int) -> None:
    if month not in MONTHS:
        raise ValueError(f"The month must be 1 to 12, got {month!r}")


def _lookups(
    inputs: Inputs, category: str, masters_dir: str | None, years: Collection[int]
) -> Lookups:
    if masters_dir is None:
        return Lookups.read(inputs, category)
    if not exists(inputs.spark, masters_dir):
        raise FileNotFoundError(f"There are no released masters at {masters_dir}")
    released_masters = master_csv_table(inputs.spark, masters_dir).read(
        [(year,) for year in years]
    )
    return Lookups.read(inputs, category, released_masters)
