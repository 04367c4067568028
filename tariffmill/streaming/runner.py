"""Shared streaming helpers for triggers, checkpoints and replay-safe micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tariffmill.workspace import stage, staging_scope


def each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    preprocess: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch(preprocess(batch), batch_id)`` for each batch.

    A batch may be replayed. The preprocessed batch is staged, so its source is read only once. It
    is read back in the session that defined the stream, because the streaming query's own session
    may have adaptive query execution disabled.
    """
    spark = stream.sparkSession

    def stage_and_process(batch: DataFrame, batch_id: int) -> None:
        with staging_scope(spark):
            process_batch(stage(preprocess(batch), spark), batch_id)

    return stream.writeStream.foreachBatch(stage_and_process)


def run(folder: str, interval: str | None, **writers: DataStreamWriter) -> None:
    """Run streaming queries, each checkpointed under ``<folder>/checkpoints/<name>``.

    The queries stop once all available files are processed or, given an ``interval`` such as
    ``"5 minutes"``, keep polling for new ones. If one query fails, the others are stopped.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    active_queries = []
    try:
        for name, writer in writers.items():
            writer = writer.option("checkpointLocation", f"{folder}/checkpoints/{name}")
            active_queries.append(writer.trigger(**trigger).start())
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
