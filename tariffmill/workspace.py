"""Working directories on storage shared by all executors.

An intermediate result that is read more than once, or that ends an iteration, is *staged*:
written as Parquet under ``spark.checkpoint.dir`` and read back. A staged table survives executor
loss, truncates the lineage, and gives the optimizer accurate size statistics, which Spark uses to
choose between a broadcast join and a shuffle join.
"""

import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

_staged_in_scope: ContextVar[list[str] | None] = ContextVar(
    "staged_in_scope", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tariffmill-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path on shared storage."""
    return f"{get_checkpoint_root(spark)}/tariffmill/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return a job's output directory: ``output_dir`` if given, otherwise a new shared path."""
    output_path = (
        output_dir.rstrip("/") if output_dir else new_temp_path(spark, "output")
    )
    log.info("Saving outputs under %s", output_path)
    return output_path


def stage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``df`` on shared storage and read it back, in ``spark`` or else its own session.

    The files are kept until the enclosing :func:`staging_scope` exits or, outside any scope, until
    the application exits.
    """
    return _stage_in_scope(_staged_in_scope.get(), df, spark or df.sparkSession)


def stage_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`stage` the result of ``compute``, then delete the intermediate tables it staged."""
    outer_scope = _staged_in_scope.get()
    with staging_scope(spark):
        return _stage_in_scope(outer_scope, compute(), spark)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged in the block on exit, so long-running streams do not accumulate them."""
    staged_dirs: list[str] = []
    token = _staged_in_scope.set(staged_dirs)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for staged_dir in staged_dirs:
            file_system, path = _locate(spark, staged_dir)
            file_system.delete(path, True)


def create_scratch_dir(spark: SparkSession, parent: str) -> str:
    """Create a directory hidden from readers of ``parent``, with the lifetime of a staged table.

    It is on the same file system as ``parent``, so its files can be renamed into ``parent``.
    """
    scratch_dir = f"{parent}/_pending-{uuid.uuid4().hex}"
    file_system, path = _locate(spark, scratch_dir)
    file_system.mkdirs(path)
    _register_cleanup(_staged_in_scope.get(), spark, scratch_dir)
    return scratch_dir


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` exists, on any file system that Spark can read."""
    file_system, path = _locate(spark, location)
    return file_system.exists(path)


def find_any_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of an arbitrary file in ``folder``, or ``None`` if there is none."""
    file_system, path = _locate(spark, folder)
    if not file_system.exists(path):
        return None
    files = file_system.listStatus(path)
    return files[0].getPath().toString() if len(files) else None


def glob_paths(spark: SparkSession, folder: str, globs: Iterable[str]) -> list[str]:
    """Return the paths under ``folder`` that match any of the glob patterns."""
    paths = []
    for glob in globs:
        file_system, pattern = _locate(spark, f"{folder}/{glob}")
        paths += [
            match.getPath().toString()
            for match in file_system.globStatus(pattern) or ()
        ]
    return paths


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a regular file."""
    file_system, path = _locate(spark, location)
    return file_system.isFile(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute URI, matching how Spark reports input file paths."""
    file_system, path = _locate(spark, location)
    return file_system.makeQualified(path).toString()


def _stage_in_scope(
    scope: list[str] | None, df: DataFrame, spark: SparkSession
) -> DataFrame:
    staged_dir = new_temp_path(spark, "stage")
    df.write.parquet(staged_dir)
    _register_cleanup(scope, spark, staged_dir)
    return spark.read.schema(df.schema).parquet(staged_dir)


def _register_cleanup(
    scope: list[str] | None, spark: SparkSession, folder: str
) -> None:
    if scope is None:
        file_system, path = _locate(spark, folder)
        file_system.deleteOnExit(path)
    else:
        scope.append(folder)


def _locate(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
