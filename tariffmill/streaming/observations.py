"""Streaming jobs over observations: measure pairs, totals, arrival metrics and markets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmill.analytics.amounts import (
    extract_export_amounts,
    is_valid_observation,
    sum_by,
)
from tariffmill.functions.codes import chapter_of
from tariffmill.functions.measures import AMOUNT, SECOND_QUANTITY, is_whole_number
from tariffmill.functions.periods import month_index_to_date, month_index, to_utc_date
from tariffmill.functions.text import is_true
from tariffmill.operators.pairing import (
    PAIRING_KEY,
    find_skewed_cells,
    join_amounts_to_quantities,
    filter_pairable,
)
from tariffmill.operators.repeats import deduplicate_rows
from tariffmill.operators.vintages import FIRST_PULL, as_first_pull, get_latest_pulls
from tariffmill.schemas import DATASET_PERIOD_KEY, PERIOD_KEY, PULL_KEY
from tariffmill.session import bounded_tasks
from tariffmill.sinks.tables import Table, list_partitions
from tariffmill.sources.inputs import Inputs
from tariffmill.streaming.journal import Journal, register
from tariffmill.streaming.runner import each_batch, run
from tariffmill.workspace import resolve_output_dir, stage

# A row is late if it arrives at least this many months after the start of its period.
LATE_AFTER_MONTHS = 3

_PAIR_SCHEMA = (
    "amount_id bigint, quantity_id bigint, dataset_id string, period_year int, period_month int, "
    "hs_code string, customs string, country string, amount string, quantity string, "
    "paired_at timestamp"
)
_TOTALS_SCHEMA = (
    "period_year int, period_month int, chapter string, "
    "amount bigint, n_rows bigint, n_revised bigint"
)
_ARRIVALS_SCHEMA = (
    "day date, n_delivered bigint, n_distinct bigint, n_late bigint, n_bad_values bigint, "
    "landed_month int"
)
_MARKETS_SCHEMA = (
    "hs_code string, country string, months array<int>, first_amount bigint"
)
_MARKET_KEY = ("hs_code", "country")


def stream_pair_measures(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append each amount and its second quantity to ``pairs/`` as soon as both have arrived.

    Rows are buffered in ``measure_journal/`` indefinitely, and duplicate deliveries are ignored.
    A pair is emitted in the batch that contains the later of its two rows. Both directories are
    journals, so they are compacted as they grow.
    """
    output_path = resolve_output_dir(spark, output_dir)
    join_key = (*DATASET_PERIOD_KEY, *PAIRING_KEY)
    measures = filter_pairable(
        Inputs(spark, data_dir).stream("observations", files_per_batch)
    ).select("obs_id", *join_key, "measure", "value", "landed_at")
    journal = Journal(
        spark,
        f"{output_path}/measure_journal",
        measures.schema,
        join_key,
        shuffle_batches=False,
    )
    # The join output already has this ordering, so a single join's pairs are written without a sort.
    pairs = Journal(
        spark,
        f"{output_path}/pairs",
        _PAIR_SCHEMA,
        DATASET_PERIOD_KEY,
        shuffle_batches=False,
    )

    def select_measure(df: DataFrame, measure: str, alias: str) -> DataFrame:
        return df.filter(F.col("measure") == measure).select(
            *join_key,
            F.col("obs_id").alias(f"{alias}_id"),
            F.col("value").alias(alias),
            F.col("landed_at").alias(f"{alias}_landed_at"),
        )

    def pair_batch(batch: DataFrame, batch_id: int) -> None:
        history = stage(journal.before(batch_id, batch))
        has_history = not history.isEmpty()
        new_rows = all_rows = deduplicate_rows(
            batch, "obs_id", is_reused=not has_history
        )
        if has_history:
            new_rows = stage(new_rows.join(history, "obs_id", "left_anti"))
            all_rows = new_rows.unionByName(history)
        skewed_cells = find_skewed_cells(all_rows, are_split=True)

        def join_measures(amounts: DataFrame, quantities: DataFrame) -> DataFrame:
            amounts = select_measure(amounts, AMOUNT, "amount")
            return join_amounts_to_quantities(
                amounts,
                select_measure(quantities, SECOND_QUANTITY, "quantity"),
                skewed_cells,
            )

        new_pairs = join_measures(new_rows, all_rows)
        if has_history:
            new_pairs = new_pairs.unionByName(join_measures(history, new_rows))
        new_pairs = new_pairs.withColumn(
            "paired_at", F.greatest("amount_landed_at", "quantity_landed_at")
        )
        skip_staging = not has_history and pairs.reads_once(batch_id)
        with journal.recording(new_rows, batch_id):
            pairs.record(new_pairs if skip_staging else stage(new_pairs), batch_id)

    def pair_in_bounded_tasks(batch: DataFrame, batch_id: int) -> None:
        with bounded_tasks(spark, batch):
            pair_batch(batch, batch_id)

    # A streaming query splits its input files using the settings in effect when it started.
    with bounded_tasks(spark):
        run(output_path, interval, pairs=each_batch(measures, pair_in_bounded_tasks))
    return pairs.read()


def stream_revised_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain monthly chapter totals in ``live_totals/``, using only each dataset's latest pull.

    ``pull_journal/`` stores each batch's sums per pull and chapter. The year partitions affected
    by a batch are recomputed from these sums, which retracts amounts superseded by a newer pull.
    """
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    first_pull = as_first_pull(inputs.stream("observations", files_per_batch))
    # Keep rows without a valid amount, with a null chapter: they still show that their pull exists.
    observations = first_pull.unionByName(
        inputs.stream("observation_revisions", files_per_batch)
    ).select(
        *PULL_KEY,
        F.when(is_valid_observation(AMOUNT), chapter_of("hs_code")).alias("chapter"),
        F.when(is_valid_observation(AMOUNT), F.col("value").try_cast("bigint")).alias(
            "amount"
        ),
        F.lit(1).cast("bigint").alias("n_rows"),
    )
    totals = Table(
        spark, f"{output_path}/live_totals", _TOTALS_SCHEMA, ("period_year",)
    )
    sum_exprs = (F.sum("amount").alias("amount"), F.sum("n_rows").alias("n_rows"))
    n_revised = F.sum(
        F.when(F.col("pull_no") > FIRST_PULL, F.col("n_rows")).otherwise(0)
    )

    def sum_by_pull_and_chapter(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*PULL_KEY, "chapter").agg(*sum_exprs)

    journal = Journal(
        spark,
        f"{output_path}/pull_journal",
        observations.schema,
        ["period_year"],
        sum_by_pull_and_chapter,
    )

    def update_totals(batch: DataFrame, batch_id: int) -> None:
        affected_years = list_partitions(batch, ["period_year"])
        all_sums = batch.unionByName(journal.before(batch_id, batch))
        latest_sums = all_sums.dropna(subset="chapter").join(
            get_latest_pulls(all_sums), list(PULL_KEY), "left_semi"
        )
        chapter_totals = latest_sums.groupBy(*PERIOD_KEY, "chapter").agg(
            *sum_exprs, n_revised.alias("n_revised")
        )
        with journal.recording(batch, batch_id):
            totals.replace(chapter_totals, covering=affected_years)

    run(
        output_path,
        interval,
        live_totals=each_batch(observations, update_totals, sum_by_pull_and_chapter),
    )
    return totals.read()


def stream_arrivals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count each UTC day's deliveries, distinct rows, late rows and bad values in ``arrivals/``.

    ``arrival_journal/`` tracks previously seen rows for deduplication. Each batch's increments to
    the daily counts are stored in ``count_journal/``, from which affected months are recomputed.
    """
    output_path = resolve_output_dir(spark, output_dir)
    observations = Inputs(spark, data_dir).stream("observations", files_per_batch)
    day = to_utc_date(F.col("landed_at"))
    deliveries = observations.select(
        "obs_id",
        day.alias("day"),
        (F.year(day) * 100 + F.month(day)).alias("landed_month"),
        (day >= month_index_to_date(month_index() + LATE_AFTER_MONTHS)).alias(
            "is_late"
        ),
        (~is_true(is_whole_number(F.col("value")))).alias("is_bad"),
    )
    day_key = ("landed_month", "day")
    count_columns = ("n_delivered", "n_distinct", "n_late", "n_bad_values")

    def deduplicate_with_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.columns).agg(F.count("*").alias("n_delivered"))

    def sum_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy(*day_key).agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )

    arrival_journal = Journal(
        spark,
        f"{output_path}/arrival_journal",
        "day date, obs_id bigint",
        ("day", "obs_id"),
    )
    count_journal = Journal(
        spark,
        f"{output_path}/count_journal",
        _ARRIVALS_SCHEMA,
        ("landed_month",),
        sum_by_day,
    )
    arrivals = Table(
        spark, f"{output_path}/arrivals", _ARRIVALS_SCHEMA, ("landed_month",)
    )

    def update_counts(batch: DataFrame, batch_id: int) -> None:
        seen_ids = arrival_journal.before(batch_id, batch).select(
            "obs_id", F.lit(True).alias("was_seen")
        )
        flagged = stage(batch.join(seen_ids, "obs_id", "left"))
        is_new = F.col("was_seen").isNull()
        conditions = (is_new, is_new & F.col("is_late"), is_new & F.col("is_bad"))
        indicators = {
            name: condition.cast("bigint")
            for name, condition in zip(count_columns[1:], conditions)
        }
        increments = stage(sum_by_day(flagged.withColumns(indicators)))
        with arrival_journal.recording(
            flagged.filter(is_new), batch_id
        ), count_journal.recording(increments, batch_id):
            arrivals.replace(
                sum_by_day(
                    increments.unionByName(count_journal.before(batch_id, increments))
                )
            )

    run(
        output_path,
        interval,
        arrivals=each_batch(deliveries, update_counts, deduplicate_with_counts),
    )
    return arrivals.read().drop("landed_month")


def stream_new_markets(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track the first and last export month of each product and destination in ``markets/``.

    Each batch looks up the entries it affects and appends their new versions, so Spark keeps no
    streaming state and other entries are not rewritten.
    """
    output_path = resolve_output_dir(spark, output_dir)
    amounts = extract_export_amounts(
        Inputs(spark, data_dir).stream("observations", files_per_batch)
    )
    sales = amounts.filter((F.col("amount") > 0) & F.col("country").isNotNull())
    markets = register(spark, f"{output_path}/markets", _MARKETS_SCHEMA, _MARKET_KEY)

    def aggregate_by_market(batch: DataFrame) -> DataFrame:
        return (
            sum_by(batch, *_MARKET_KEY, "month")
            .groupBy(*_MARKET_KEY)
            .agg(
                F.collect_list("month").alias("months"),
                F.min_by("amount", "month").alias("first_amount"),
            )
        )

    def upsert_markets(batch: DataFrame, batch_id: int) -> None:
        entries = batch.unionByName(markets.before(batch_id, batch).drop("batch_id"))
        first_month = F.array_min("months")
        # Each market has at most two entries here: one stored and one from this batch.
        first_amount = F.when(
            F.min(first_month) == F.max(first_month), F.sum("first_amount")
        )
        merged = entries.groupBy(*_MARKET_KEY).agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("months")))).alias(
                "months"
            ),
            first_amount.otherwise(F.min_by("first_amount", first_month)).alias(
                "first_amount"
            ),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        markets.record(merged, batch_id)

    run(
        output_path,
        interval,
        markets=each_batch(sales, upsert_markets, aggregate_by_market),
    )
    return markets.read().select(
        "hs_code",
        "country",
        month_index_to_date(F.array_min("months")).alias("first_month"),
        month_index_to_date(F.array_max("months")).alias("last_month"),
        "first_amount",
        F.size("months").alias("n_months"),
    )
