"""Jobs that load and maintain the fact table from statistics landed as rows."""

from pyspark.sql import DataFrame, SparkSession

from tariffmill.analytics.amounts import CELL_KEYS
from tariffmill.operators import facts, funnel, vintages
from tariffmill.operators.facts import Lookups, product_pairs
from tariffmill.schemas import (
    CHAPTER_LABELS,
    DATASET_PERIOD_KEY,
    FACT_COLUMNS,
    FACT_SCHEMA,
    LEVELS,
    PERIOD_KEY,
)
from tariffmill.session import bounded_tasks
from tariffmill.sinks.logs import write_report_in_background, write_report
from tariffmill.sinks.published import fact_csv_table
from tariffmill.sinks.tables import Table, partition_filter, list_partitions
from tariffmill.sources.inputs import Inputs
from tariffmill.stores.cursors import CursorIndex
from tariffmill.stores.facts import FactStore, save_facts
from tariffmill.stores.loads import MonthlyLoader
from tariffmill.stores.mart import DIMENSION_KEYS, TradeMart
from tariffmill.workspace import resolve_output_dir, stage

# Smaller batches lose less work when interrupted. Larger batches need fewer scans of input that
# is not partitioned by month.
MONTHS_PER_COMMIT = 48


def overwrite_monthly_facts(inputs: Inputs, table: Table) -> DataFrame:
    """Overwrite the facts of every month that has observations, and return the full table."""
    observations_df = inputs.observations()
    lookups = Lookups.read(inputs)
    with bounded_tasks(inputs.spark, observations_df):
        save_facts(
            table,
            product_pairs(observations_df, lookups),
            lookups,
            covering=observations_df,
        )
    return table.read()


def trade_facts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Join amounts to quantities, enrich with hierarchy and region, and write ``facts/``.

    Every monthly partition that has observations is overwritten.
    """
    table = Table(
        spark, f"{resolve_output_dir(spark, output_dir)}/facts", FACT_SCHEMA, PERIOD_KEY
    )
    return overwrite_monthly_facts(Inputs(spark, data_dir), table)


def trade_reconciliation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish :func:`trade_facts` and report how each rule changes the row count and amount.

    Each dataset and month is traced through eight stages, which are written to the
    ``reconciliation`` report. The job fails if the stored facts differ from the final stage.
    """
    inputs = Inputs(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    observations_df = inputs.observations()
    published_df = trade_facts(spark, data_dir, output_dir=output_root)
    reconciliation_df = stage(
        funnel.trace_amounts(observations_df, Lookups.read(inputs))
    )
    write_report(reconciliation_df, output_root, "reconciliation")
    overwritten_df = published_df.filter(
        partition_filter(PERIOD_KEY, list_partitions(observations_df, PERIOD_KEY))
    )
    if discrepancy := funnel.find_discrepancies(
        reconciliation_df, overwritten_df
    ).first():
        raise ValueError(
            f"The stored facts are not those of the landed amounts: {discrepancy}"
        )
    return reconciliation_df


def resumable_load(
    spark: SparkSession,
    data_dir: str,
    *,
    months_per_commit: int = MONTHS_PER_COMMIT,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally load new or changed months into ``facts/`` and summarise the full table.

    Rerun with the same ``output_dir`` after an interruption, or when more rows have landed; the
    checkpoint in ``finished_months/`` determines which months are pending. ``run_no`` identifies
    the run that published each month.
    """
    inputs = Inputs(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    loader = MonthlyLoader(inputs.observations(), Lookups.read(inputs), output_root)
    loader.run(months_per_commit)
    return loader.summary()


def backfill_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    months_per_commit: int = MONTHS_PER_COMMIT,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate a restart: stop a load halfway, then finish it with :func:`resumable_load`."""
    inputs = Inputs(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    observations_df = inputs.observations()
    lookups = Lookups.read(inputs)
    if periods := list_partitions(
        facts.get_paired_cell_periods(observations_df, lookups), PERIOD_KEY
    ):
        midpoint = periods[(len(periods) - 1) // 2]
        MonthlyLoader(observations_df, lookups, output_root).run(
            months_per_commit, until=midpoint
        )
    return resumable_load(
        spark, data_dir, months_per_commit=months_per_commit, output_dir=output_root
    )


def trade_month_replace(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update ``fact_store/`` to the latest pull of every revised dataset and month.

    First-published observations count as pull 1. Only months whose pull, rows or master have
    changed since the last run are rewritten. ``pull_no`` identifies each fact's source pull.
    """
    inputs = Inputs(spark, data_dir)
    store = _create_fact_store(inputs, output_dir)
    store.apply_revisions(inputs.revisions())
    return store.read().select(*DATASET_PERIOD_KEY, *FACT_COLUMNS, "pull_no")


def trade_relabel(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Propagate master corrections from the drafts to the facts in ``fact_store/``.

    ``draft_id`` identifies the draft that supplied a fact's current labels, if any.
    """
    inputs = Inputs(spark, data_dir)
    store = _create_fact_store(inputs, output_dir)
    store.relabel(inputs.drafts())
    return store.read().select(*DATASET_PERIOD_KEY, *FACT_COLUMNS, "draft_id")


def typed_trade_table(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the facts as monthly CSV files, then load all of them into ``typed_facts/``.

    Non-integer values become null and their rows are kept; the raw text is written to the
    ``unreadable_values`` report. The files in ``dataset_facts/`` are gzipped because they repeat
    a product's labels on every line.
    """
    inputs = Inputs(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    csv_table = fact_csv_table(
        spark, f"{output_root}/dataset_facts", with_dataset=True, compression="gzip"
    )
    exported_df = overwrite_monthly_facts(inputs, csv_table)
    with bounded_tasks(spark):
        # Parse the CSV once for both outputs. Neither needs the labels, which are most of the data.
        raw_df = stage(exported_df.drop(*CHAPTER_LABELS, *LEVELS))
        typed_df = facts.cast_fact_types(raw_df)
        typed_table = Table(
            spark, f"{output_root}/typed_facts", typed_df.schema, PERIOD_KEY
        )
        with write_report_in_background(
            facts.unreadable_values(raw_df), output_root, "unreadable_values"
        ):
            # Skip the shuffle: rows read from monthly files are already clustered by month.
            typed_table.replace_unshuffled(typed_df, covering=inputs.observations())
    return typed_table.read().drop(*PERIOD_KEY)


def trade_mart(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the current rows from all three feeds into the star schema in ``mart/``.

    For each dataset and month, the source precedence is the latest revision, then first-published
    observations, then current responses. Subsequent loads preserve all keys, overwrite only
    changed months, delete withdrawn months, and complete any previously failed load.
    """
    inputs = Inputs(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    revisions_df = inputs.revisions()
    observations_df = inputs.observations()
    mart = TradeMart(spark, f"{output_root}/mart")
    with bounded_tasks(spark):
        responses = CursorIndex(inputs, output_root).read()
    with bounded_tasks(spark, revisions_df, observations_df, responses.parsed):
        current_df = vintages.get_current_rows(
            revisions_df, observations_df, responses.rows
        )
        mart.load(current_df, inputs.masters(), inputs.countries())
    key_columns = (f"{name}_key" for name in DIMENSION_KEYS)
    label_columns = ("region", "chapter_name", "level0", "quantity_unit")
    return mart.read().select(
        *CELL_KEYS, "source", *key_columns, *label_columns, "amount", "quantity"
    )


def _create_fact_store(inputs: Inputs, output_dir: str | None) -> FactStore:
    output_root = resolve_output_dir(inputs.spark, output_dir)
    store = FactStore(inputs.spark, f"{output_root}/fact_store", Lookups.read(inputs))
    store.load(inputs.observations())
    return store
