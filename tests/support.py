"""Test helpers for building small tables and comparing results regardless of row order."""

import csv
import importlib
import importlib.util
import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tariffmill.jobs import Job
from tariffmill.schemas import INPUT_SCHEMAS


def timestamp_at(minutes: int) -> datetime:
    """Return the timestamp ``minutes`` minutes after 2026-01-01 00:00 UTC."""
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is DDL or an input table name. Omitted values are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame using :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_input_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Append one Parquet file of rows to each named input table in ``folder``."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write, then rename atomically, so a running stream never reads a partial file.
        pq.write_table(make_arrow_table(name, rows), table_dir / "_landing")
        (table_dir / "_landing").rename(
            table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet"
        )
    return str(folder)


def stored(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def records(rows: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return rows.toArrow().to_pylist()


def to_sorted_tuples(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, optionally selecting ``columns`` from a DataFrame."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in rows.columns)))


def select_fields(rows: Iterable[dict], columns: Sequence[str]) -> list[tuple]:
    """Return the given fields of each dictionary as a tuple."""
    return [tuple(row[column] for column in columns) for row in rows]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values first, so that rounding cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | datetime)
        ]
        timestamps = [value.timestamp() for value in row if isinstance(value, datetime)]
        return (
            exact_values,
            timestamps,
            [value for value in row if isinstance(value, float)],
        )

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = (
        to_sorted_tuples(actual) if isinstance(actual, DataFrame) else sort_rows(actual)
    )
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(data_dir: str, query: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        for name, rows in extra_tables.items():
            connection.register(name, rows)
        return connection.sql(query).to_arrow_table()


def get_job_sql(job: Job) -> str | None:
    """Return the job's reference DuckDB query from its companion ``_sql`` module, if any."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``result`` has the columns and rows of the query output, which must be non-empty."""
    expected = run_sql(data_dir, query)
    actual = result.toArrow()
    assert expected.num_rows, "the input gives the statement nothing to find"
    assert actual.column_names == expected.column_names
    if not _are_tables_equal(actual, expected):
        assert_same_rows(to_sorted_tuples(actual), to_sorted_tuples(expected))


def assert_job_matches_sql(spark: SparkSession, job: Job, data_dir: str) -> None:
    """Assert that a job's output matches its reference SQL query."""
    assert_matches_sql(job(spark, data_dir), data_dir, get_job_sql(job))


def read_csv_rows(folder: Path) -> list[list[str]]:
    """Read the rows of all CSV files under ``folder``, including headers, in path order."""
    rows = []
    for path in sorted(folder.rglob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.reader(file)
    return rows


def read_report(output_dir: Path, name: str) -> list[dict]:
    """Read the rows from all runs of a report as dictionaries."""
    header, *rows = read_csv_rows(output_dir / "reports" / name)
    return [dict(zip(header, row)) for row in rows if row != header]


def list_data_files(folder: Path) -> set[Path]:
    """List data files under ``folder``. Spark names them uniquely, so rewrites are detectable."""
    return {path.relative_to(folder) for path in folder.rglob("part-*")}


def _are_tables_equal(one: pa.Table, other: pa.Table) -> bool:
    """Check exact equality in DuckDB, a fast path that avoids comparing large results row by row."""
    with duckdb.connect() as connection:
        connection.register("one", one).register("other", other)
        unmatched = connection.sql("FROM one EXCEPT ALL FROM other LIMIT 1").fetchall()
    return one.num_rows == other.num_rows and not unmatched


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9)
    return one == other
