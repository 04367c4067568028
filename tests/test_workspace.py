"""Tests for DataFrame staging, side outputs and the CLI."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tariffmill import cli
from tariffmill.session import meanwhile
from tariffmill.workspace import (
    get_checkpoint_root,
    stage,
    stage_with_cleanup,
    staging_scope,
)
from tests.support import to_sorted_tuples


def get_staging_dir(staged_df) -> Path:
    return Path(urlparse(staged_df.inputFiles()[0]).path).parent


def test_staging_scope_deletes_only_data_staged_within_it(spark):
    unscoped_df = stage(spark.range(3))
    with staging_scope(spark):
        scoped_dir = get_staging_dir(stage(unscoped_df))
        assert (
            scoped_dir.is_relative_to(urlparse(get_checkpoint_root(spark)).path)
            and scoped_dir.exists()
        )
    assert not scoped_dir.exists()
    assert to_sorted_tuples(unscoped_df) == [(0,), (1,), (2,)]


def test_stage_with_cleanup_keeps_result_and_deletes_intermediates(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(stage(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    assert to_sorted_tuples(stage_with_cleanup(spark, compute)) == [(1,), (2,)]
    assert not get_staging_dir(intermediate_dfs[0]).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_side_output_exception_propagates_to_job(spark):
    with pytest.raises(ZeroDivisionError), meanwhile(spark, lambda: 1 / 0):
        pass


def test_cli_passes_typed_options_to_job(spark, tiny_dir, tmp_path):
    cli.main(
        ["top_products", tiny_dir, "--count", "2", "--result", str(tmp_path / "top")]
    )
    assert set(to_sorted_tuples(spark.read.parquet(str(tmp_path / "top")), "rank")) == {
        (1,),
        (2,),
    }


def test_cli_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "monthly_trade" in capsys.readouterr().out
