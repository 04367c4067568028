"""Jobs that write statistics minimize shuffles and keep task sizes bounded as the input grows."""

import gzip
from typing import NamedTuple

import pytest

from tariffmill import session
from tariffmill.operators.repeats import deduplicate_rows
from tariffmill.plans import facts, quality, revisions
from tariffmill.plans.drafts import MAX_UNSHUFFLED_YEARS, master_repair
from tariffmill.plans.steps.trade import trade_sink
from tariffmill.sinks.tables import Table
from tariffmill.streaming.observations import stream_pair_measures
from tests.samples import LOOKUPS, trade
from tests.support import (
    assert_same_rows,
    timestamp_at,
    list_data_files,
    make_df,
    write_input_tables,
)

N_CELLS = 200
N_ROWS = 2 * N_CELLS
N_PARTITIONS = 10


class ShuffleMetrics(NamedTuple):
    columns: list[str]
    n_rows: int
    n_partitions: int


def collect_shuffle_metrics(plan) -> list[ShuffleMetrics]:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return collect_shuffle_metrics(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return collect_shuffle_metrics(plan.plan())
    children = plan.children()
    shuffles = [
        shuffle
        for i in range(children.size())
        for shuffle in collect_shuffle_metrics(children.apply(i))
    ]
    if plan.nodeName() == "Exchange":
        n_rows = plan.metrics().apply("shuffleRecordsWritten").value()
        n_partitions = plan.outputPartitioning().numPartitions()
        shuffles.append(
            ShuffleMetrics(list(plan.schema().fieldNames()), n_rows, n_partitions)
        )
    return shuffles


@pytest.fixture
def shuffles_of(spark, tmp_path, monkeypatch):
    """Run a job on input with one duplicate row and collect shuffle metrics for all its writes."""
    rows = [row for n in range(N_CELLS) for row in trade(str(n), customs=f"{n}_Port")]
    empty_tables = {
        "observation_revisions": [],
        "stat_responses": [],
        "master_drafts": [],
    }
    data_dir = write_input_tables(
        tmp_path, observations=rows + rows[:1], **empty_tables, **LOOKUPS
    )
    df_class, shuffles = type(spark.range(0)), []
    original_write = df_class.write.fget

    def record_shuffles_and_write(df):
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
        shuffles.extend(collect_shuffle_metrics(execution.executedPlan()))
        return original_write(df)

    def run(job, expected_count: int) -> list[ShuffleMetrics]:
        assert (
            job(spark, data_dir, output_dir=str(tmp_path / "out")).count()
            == expected_count
        )
        return shuffles

    monkeypatch.setattr(df_class, "write", property(record_shuffles_and_write))
    monkeypatch.setattr(session, "PARTITION_ROWS", N_ROWS // N_PARTITIONS)
    return run


def avg_shuffles_per_row(shuffles: list[ShuffleMetrics]) -> float:
    def has_cell_keys(shuffle: ShuffleMetrics) -> bool:
        return all(name in "".join(shuffle.columns) for name in ("hs_code", "customs"))

    return (
        sum(shuffle.n_rows for shuffle in shuffles if has_cell_keys(shuffle)) / N_ROWS
    )


def min_shuffle_partitions(shuffles: list[ShuffleMetrics]) -> int:
    return min(
        shuffle.n_partitions for shuffle in shuffles if shuffle.n_rows >= N_CELLS
    )


def test_removes_only_exact_duplicates(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, "c"),
        (None, "c"),
        (0, "c"),
        (2, None),
        (3, "a"),
    ]
    for input_rows in (rows, rows[-2:]):
        assert_same_rows(
            deduplicate_rows(make_df(spark, "id bigint, v string", input_rows), "id"),
            set(input_rows),
        )


def test_bounded_tasks_keeps_stricter_settings_and_restores_config(spark):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.files.maxPartitionBytes", "1MB")
    original_conf = isolated_spark.conf.getAll
    with pytest.raises(OSError), session.bounded_tasks(
        isolated_spark, isolated_spark.range(20 * session.PARTITION_ROWS)
    ):
        assert isolated_spark.conf.get("spark.sql.files.maxPartitionBytes") == "1MB"
        assert isolated_spark.conf.get(
            "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        ) == str(16 << 20)
        assert isolated_spark.conf.get("spark.sql.shuffle.partitions") == "20"
        raise OSError("stopped by the test")
    assert isolated_spark.conf.getAll == original_conf


def test_measure_batch_is_shuffled_only_for_pairing(shuffles_of):
    shuffles = shuffles_of(stream_pair_measures, N_CELLS)
    assert (
        avg_shuffles_per_row(shuffles) < 1.1
        and min_shuffle_partitions(shuffles) >= N_PARTITIONS
    )


def test_measure_batch_is_deduplicated_once(shuffles_of):
    shuffles = shuffles_of(stream_pair_measures, N_CELLS)
    assert sum("obs_id" in shuffle.columns for shuffle in shuffles) == 1


def test_mart_shuffles_aggregated_cells_instead_of_raw_rows(shuffles_of):
    shuffles = shuffles_of(facts.trade_mart, N_CELLS)
    assert (
        avg_shuffles_per_row(shuffles) < 0.6
        and min_shuffle_partitions(shuffles) >= N_PARTITIONS
    )


def test_initial_versions_are_shuffled_only_to_partition_by_month(shuffles_of):
    shuffles = shuffles_of(revisions.observation_history, N_ROWS)
    assert (
        avg_shuffles_per_row(shuffles) < 1.1
        and min_shuffle_partitions(shuffles) >= N_PARTITIONS
    )


def test_draft_rows_far_from_gaps_are_shuffled_only_to_partition_by_year(
    spark, shuffles_of, tmp_path
):
    draft = {
        "draft_id": 1,
        "edition_year": 2022,
        "level0": "Horses",
        "level1": "－Pure",
    }
    rows = [draft | {"row_no": n, "hs_code": f"{n:04d}21000"} for n in range(N_ROWS)]
    write_input_tables(
        tmp_path, master_drafts=[*rows, rows[0] | {"row_no": N_ROWS, "level0": None}]
    )
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffles = shuffles_of(
        lambda _, *args, **kwargs: master_repair(isolated_spark, *args, **kwargs),
        N_ROWS + 1,
    )
    assert sum(shuffle.n_rows for shuffle in shuffles) < 1.3 * N_ROWS


@pytest.mark.parametrize(
    ("n_years", "n_moves"), [(10, 0), (MAX_UNSHUFFLED_YEARS + 1, 1)]
)
def test_drafts_spanning_few_years_are_written_without_shuffle(
    shuffles_of, tmp_path, n_years, n_moves
):
    draft = {"draft_id": 1, "hs_code": "010121000", "level0": "Horses"}
    rows = [
        draft | {"row_no": n, "edition_year": 1990 + n % n_years} for n in range(N_ROWS)
    ]
    write_input_tables(tmp_path, master_drafts=rows)
    shuffles = shuffles_of(master_repair, N_ROWS)
    assert (
        sum(shuffle.n_rows for shuffle in shuffles if "level0" in shuffle.columns)
        == n_moves * N_ROWS
    )
    assert len(list_data_files(tmp_path / "out" / "repaired_drafts")) == n_years


def test_quarantine_replay_shuffles_accepted_rows_once(shuffles_of):
    shuffles = shuffles_of(quality.quarantine_replay, 0)
    assert (
        avg_shuffles_per_row(shuffles) < 1.1
        and min_shuffle_partitions(shuffles) >= N_PARTITIONS
    )


def test_typed_facts_are_read_from_gzip_without_extra_shuffle(shuffles_of, tmp_path):
    shuffles = shuffles_of(facts.typed_trade_table, N_CELLS + 1)
    assert (
        avg_shuffles_per_row(shuffles) < 1.6
        and min_shuffle_partitions(shuffles) >= N_PARTITIONS
    )
    assert {
        path.suffix for path in list_data_files(tmp_path / "out" / "dataset_facts")
    } == {".gz"}


def test_accepted_rows_are_shuffled_only_to_partition_by_month(shuffles_of):
    shuffles = shuffles_of(quality.observation_quarantine, 0)
    assert (
        avg_shuffles_per_row(shuffles) < 1.1
        and min_shuffle_partitions(shuffles) >= N_PARTITIONS
    )


def test_fact_store_load_has_bounded_task_size(shuffles_of):
    shuffles = shuffles_of(facts.trade_month_replace, N_CELLS + 1)
    assert (
        avg_shuffles_per_row(shuffles) < 1.6
        and min_shuffle_partitions(shuffles) >= N_PARTITIONS
    )


def test_published_facts_are_gzipped_unless_compression_is_disabled(
    spark, shuffles_of, tmp_path
):
    assert min_shuffle_partitions(shuffles_of(trade_sink, N_CELLS + 1)) >= N_PARTITIONS
    trade_sink(
        spark, str(tmp_path), compression="none", output_dir=str(tmp_path / "plain")
    )
    decompressed = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/**/*.csv.gz")
    ]
    plain = [path.read_bytes() for path in tmp_path.glob("plain/**/*.csv")]
    lines = set(b"".join(decompressed).splitlines())
    assert len(lines) == 1 + N_CELLS and lines == set(b"".join(plain).splitlines())


def test_facts_are_stored_and_relabelled_in_small_splits(spark, tmp_path, monkeypatch):
    draft = {
        "draft_id": 1,
        "edition_year": 2022,
        "saved_at": timestamp_at(0),
        "row_no": 0,
    }
    drafts = [draft | {"hs_code": "010121000", "level0": "Ponies"}]
    data_dir = write_input_tables(
        tmp_path, observations=trade("1"), master_drafts=drafts, **LOOKUPS
    )
    split_sizes = []
    original_replace = Table.replace_unshuffled

    def record_split_size_and_replace(table, *args):
        split_sizes.append(table.spark.conf.get("spark.sql.files.maxPartitionBytes"))
        original_replace(table, *args)

    monkeypatch.setattr(Table, "replace_unshuffled", record_split_size_and_replace)
    assert facts.trade_relabel(spark, data_dir).first()["level0"] == "Ponies"
    assert split_sizes == [str(8 << 20)] * 2
