"""The task count scales with the number of outlines, so task size stays bounded."""

import pytest
from pyspark.sql import functions as F

from tariffmill.operators import groups
from tariffmill.plans import outlines
from tests.support import write_input_tables

# The product code is outside the heading above it, so inheritance by code prefix and by
# indentation disagree.
OUTLINE_ROWS = [
    (0, "01.01", "", "Horses", "", ""),
    (1, "0102.21", "000", "－Cattle", "", "NO"),
]


@pytest.fixture
def tasks_per_core(spark, tmp_path, monkeypatch):
    """Run a job on input sized for four tasks per core and return the observed tasks per core."""
    n_cores = spark.sparkContext.defaultParallelism
    rows = [
        (outline_id, 2022, "01", *row)
        for outline_id in range(40 * n_cores)
        for row in OUTLINE_ROWS
    ]
    data_dir = write_input_tables(tmp_path, outline_rows=rows)
    monkeypatch.setattr(groups, "TASK_ROWS", 20)

    def run(job) -> float:
        result_rows = (
            job(spark, data_dir).withColumn("task", F.spark_partition_id()).collect()
        )
        return len({row["task"] for row in result_rows}) / n_cores

    return run


def test_outline_tree_has_bounded_task_size(tasks_per_core):
    assert tasks_per_core(outlines.outline_tree) > 3


def test_inheritance_disagreements_has_bounded_task_size(tasks_per_core):
    assert tasks_per_core(outlines.inheritance_disagreements) > 3
