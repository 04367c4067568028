"""Track revised statistics. Each pull of a dataset and period is a full snapshot of its figures."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffmill.functions.measures import whole_number
from tariffmill.joins import join_null_safe
from tariffmill.operators.repeats import split_duplicate_candidates, deduplicate_rows
from tariffmill.schemas import DATASET_PERIOD_KEY, PULL_KEY
from tariffmill.workspace import stage

FIRST_PULL = 1

# Natural key that identifies a published figure across pulls.
FIGURE_KEY = (
    *DATASET_PERIOD_KEY,
    "hs_code",
    "measure_label",
    "customs",
    "country",
    "year",
)


def as_first_pull(observations: DataFrame) -> DataFrame:
    """Add ``pull_no`` to first-published observations to match the revisions schema."""
    return observations.withColumn("pull_no", F.lit(FIRST_PULL))


def get_latest_pulls(rows: DataFrame) -> DataFrame:
    """Return the highest ``pull_no`` for each dataset and period."""
    return rows.groupBy(*DATASET_PERIOD_KEY).agg(F.max("pull_no").alias("pull_no"))


def get_current_rows(
    revisions: DataFrame, observations: DataFrame, fetched: DataFrame
) -> DataFrame:
    """Return each dataset and period from the first feed that has it, named in ``source``.

    Only the latest pull of the revisions is used, and rows delivered twice are deduplicated.
    """
    key = list(DATASET_PERIOD_KEY)
    columns = [*key, "hs_code", "measure_label", "customs", "country", "value"]
    latest_pulls = stage(get_latest_pulls(revisions))
    landed_keys = stage(
        observations.select(key).union(latest_pulls.select(key)).distinct()
    )

    def deduplicate(rows: DataFrame, *extra_columns: str) -> DataFrame:
        return deduplicate_rows(
            rows.select("obs_id", *columns, *extra_columns), "obs_id"
        )

    feeds = {
        "observation_revisions": deduplicate(revisions, "pull_no").join(
            latest_pulls, list(PULL_KEY), "left_semi"
        ),
        "observations": deduplicate(observations).join(latest_pulls, key, "left_anti"),
        "stat_responses": fetched.join(landed_keys, key, "left_anti"),
    }
    tagged_feeds = (
        rows.select(*columns, F.lit(name).alias("source"))
        for name, rows in feeds.items()
    )
    return reduce(DataFrame.unionByName, tagged_feeds)


def extract_figures(rows: DataFrame) -> DataFrame:
    """Return each figure's ``value`` per pull, resolving duplicates by the highest ``obs_id``."""
    key = (*FIGURE_KEY, "pull_no")
    unique_rows, candidates = split_duplicate_candidates(rows, F.xxhash64(*key))
    latest = candidates.groupBy(*key).agg(F.max_by("value", "obs_id").alias("value"))
    # Match max_by above: a row with a null obs_id contributes no value.
    value = F.when(F.isnotnull("obs_id"), F.col("value"))
    return unique_rows.select(*key, value.alias("value")).unionByName(latest)


def diff_revisions(observations: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return figures added, removed or changed from first publication to the latest revision."""
    latest_pulls = stage(get_latest_pulls(revisions))
    old = observations.join(latest_pulls, list(DATASET_PERIOD_KEY)).withColumnRenamed(
        "obs_id", "old_id"
    )
    new = revisions.join(latest_pulls, list(PULL_KEY), "left_semi").withColumnRenamed(
        "obs_id", "new_id"
    )
    compared = (
        old.unionByName(new, allowMissingColumns=True)
        .groupBy(*FIGURE_KEY, "pull_no")
        .agg(
            F.count("old_id").alias("n_old"),
            F.count("new_id").alias("n_new"),
            F.max_by("value", "old_id").alias("old_value"),
            F.max_by("value", "new_id").alias("new_value"),
        )
    )
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    change = (
        F.when(F.col("n_old") == 0, "added")
        .when(F.col("n_new") == 0, "removed")
        .when(~old_value.eqNullSafe(new_value), "changed")
    )
    delta = whole_number(new_value) - whole_number(old_value)
    return compared.select(
        *FIGURE_KEY,
        "pull_no",
        change.alias("change"),
        old_value,
        new_value,
        delta.alias("delta")
    ).filter(F.col("change").isNotNull())


def build_initial_versions(pull_figures: DataFrame) -> DataFrame:
    """Build the version history without a shuffle, for datasets and periods with a single pull."""
    null_to_pull = F.lit(None).cast("int").alias("to_pull")
    return pull_figures.select(
        *FIGURE_KEY, F.col("pull_no").alias("from_pull"), null_to_pull, "value"
    )


def build_version_history(pull_figures: DataFrame, pulls: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from the output of :func:`extract_figures`.

    Consecutive ``pulls`` with the same value form one version, starting at ``from_pull``.
    ``to_pull`` is the pull that changed or removed the figure, or null for the current version.
    """
    pull_window = Window.partitionBy(*DATASET_PERIOD_KEY).orderBy("pull_no")
    ordered_pulls = pulls.withColumns(
        {
            "place": F.row_number().over(pull_window),
            "next_pull": F.lead("pull_no").over(pull_window),
        }
    )
    # Gaps and islands: within a run, the pull's position minus its per-value rank is constant.
    rank = F.row_number().over(
        Window.partitionBy(*FIGURE_KEY, "value").orderBy("pull_no")
    )
    return (
        pull_figures.join(stage(ordered_pulls), list(PULL_KEY))
        .withColumn("run", F.col("place") - rank)
        .groupBy(*FIGURE_KEY, "value", "run")
        .agg(
            F.min("pull_no").alias("from_pull"),
            F.max_by("next_pull", "pull_no").alias("to_pull"),
        )
        .select(*FIGURE_KEY, "from_pull", "to_pull", "value")
    )


def get_figures_as_of(history: DataFrame, pulls: DataFrame) -> DataFrame:
    """Return the figures as of each of ``pulls``; the inverse of :func:`build_version_history`."""
    pull_no = F.col("pull_no")
    to_pull = F.col("to_pull")
    is_valid = (F.col("from_pull") <= pull_no) & (
        to_pull.isNull() | (pull_no < to_pull)
    )
    valid_versions = join_null_safe(history, pulls, DATASET_PERIOD_KEY).filter(is_valid)
    return valid_versions.select(*FIGURE_KEY, "pull_no", "value")
