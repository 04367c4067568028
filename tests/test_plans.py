"""Check that the physical plans have the properties the jobs rely on at scale."""

import re
from pathlib import Path

import pytest

from tariffmill.operators.master import build_page_masters
from tariffmill.plans import markets, masters, outlines, responses, totals, trade
from tariffmill.plans.steps import inheritance, repairs
from tariffmill.plans.steps import trade as steps
from tariffmill.sources.inputs import Inputs
from tests.support import make_df


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_page_is_parsed_once_and_labelled_without_shuffle(spark, tiny_dir, plan_of):
    inputs = Inputs(spark, tiny_dir)
    plan = plan_of(build_page_masters(inputs.pages(), inputs.chapters()))
    assert extract_operators(plan).count("ArrowEvalPython") == 1
    assert (
        "Window" not in extract_operators(plan)
        and "hashpartitioning(page_id" not in plan
    )
    assert plan.count("sort_array(") == 1


@pytest.mark.parametrize(
    ("job", "heavy", "n_scans", "n_pairings"),
    [
        (trade.trade_backfill, "body", 1, 1),
        (steps.union_response_pages, "body", 1, 0),
        (masters.hs_master, "content", 2, 0),
    ],
)
def test_page_content_is_not_shuffled_when_auto_broadcast_is_disabled(
    spark, tiny_dir, tmp_path, monkeypatch, job, heavy, n_scans, n_pairings
):
    session, plans = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Simulate a large table by reading the pages in more splits than there are cores.
    n_bytes = Path(tiny_dir, "tariff_pages.parquet").stat().st_size
    split_bytes = n_bytes // (2 * spark.sparkContext.defaultParallelism)
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    df_class = type(spark.range(0))
    original_write = df_class.write.fget

    def explain_and_write(df):
        explain = spark._jvm.PythonSQLUtils.explainString
        plans.append(explain(df._jdf.queryExecution(), "formatted"))
        return original_write(df)

    def run_and_collect_plan_nodes() -> list[str]:
        plans.clear()
        explain_and_write(job(session, tiny_dir, output_dir=str(tmp_path)))
        return [node for plan in plans for node in re.split(r"\n\(\d+\) ", plan)[1:]]

    monkeypatch.setattr(df_class, "write", property(explain_and_write))
    first_run = run_and_collect_plan_nodes()
    second_run = run_and_collect_plan_nodes()
    for nodes in (first_run, second_run):
        page_operators = [node.split()[0] for node in nodes if f"{heavy}#" in node]
        assert (
            "Exchange" not in page_operators and page_operators.count("Scan") == n_scans
        )
        assert (
            sum("Join" in node.split()[0] and "customs#" in node for node in nodes)
            == n_pairings
        )


def test_repair_and_inheritance_use_one_shuffle_and_no_join(spark, tiny_dir, plan_of):
    operators = extract_operators(plan_of(outlines.hierarchy_inherit(spark, tiny_dir)))
    assert (operators.count("Exchange"), operators.count("Sort")) == (1, 2)
    assert not any("Join" in name for name in operators)


def test_responses_are_parsed_in_the_jvm(spark, tiny_dir, plan_of):
    assert "Python" not in plan_of(responses.response_rows(spark, tiny_dir))


def test_fact_pairing_uses_sort_merge_join_and_no_forced_broadcast(
    spark, tiny_dir, plan_of
):
    assert (
        extract_operators(plan_of(steps.trade_columns(spark, tiny_dir))).count(
            "SortMergeJoin"
        )
        == 1
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert not re.search(
        "Broadcast|Cartesian", plan_of(steps.trade_columns(session, tiny_dir))
    )


def test_analytics_push_down_filters_and_prune_columns(spark, tiny_dir, plan_of):
    plan = plan_of(markets.destination_concentration(spark, tiny_dir))
    assert re.search(r"PushedFilters: .*In\(measure_label", plan)
    columns = re.findall(r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan)[1])
    assert (
        columns
        == "period_year period_month hs_code measure_label country value".split()
    )


def test_ranking_applies_partial_limit_before_shuffle(spark, tiny_dir, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(totals.top_products(spark, tiny_dir))
    )


@pytest.mark.parametrize(
    ("job", "chapter"),
    [
        (inheritance.densify_code_range, 72),
        (inheritance.range_forward_fill, 72),
        (inheritance.asof_level4, 72),
        (inheritance.inherit_level0_flat, 80),
        (repairs.major_fill_flat, 80),
    ],
)
def test_single_chapter_step_pushes_down_chapter_filter(
    spark, tiny_dir, plan_of, job, chapter
):
    assert re.search(
        rf"PushedFilters: .*EqualTo\(chapter,{chapter}\)", plan_of(job(spark, tiny_dir))
    )


def test_master_scan_pushes_down_year_filter(spark, tiny_dir, plan_of):
    plan = plan_of(steps.master_scan(spark, tiny_dir, year=2022))
    assert "EqualTo(edition_year,2022)" in plan and "observations" not in plan


def test_page_scan_pushes_down_crawl_filter(spark, tiny_dir, plan_of):
    pages = Inputs(spark, tiny_dir).pages_of(make_df(spark, "crawls", [(7,), (8,)]))
    assert re.search(r"PushedFilters: .*In\(crawl_id, \[7,8\]", plan_of(pages))


def test_raw_file_listing_is_pruned_by_month_and_crawl(spark, tmp_path):
    expected_files = [
        "stat_responses/A/2022/01/1/1.csv",
        "stat_responses/B/2022/1/1/1.csv",
        "tariff_pages/7/h/p",
    ]
    excluded_files = [
        "stat_responses/A/2022/11/1/1.csv",
        "stat_responses/A/2021/01/1/1.csv",
        "tariff_pages/77/h/p",
    ]
    for name in expected_files + excluded_files:
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text("content")
    inputs = Inputs(spark, str(tmp_path))
    scans = (
        inputs.responses([(2022, 1)]),
        inputs.pages_of(make_df(spark, "crawls", [(7,)])),
    )
    files = sorted(
        file.split(f"{tmp_path}/")[1] for scan in scans for file in scan.inputFiles()
    )
    assert files == expected_files
    assert inputs.responses([(1999, 1)]).isEmpty()
