"""Archive web pages as WARC files that are byte-identical regardless of input partitioning.

Records are compressed map-side and shuffled once, into shards range-partitioned by URL and
``page_id``. Spark's own range partitioning resamples on every run, so shard bounds come from a
deterministic hash-based sample instead. Each task writes its shard to rolling files under temporary
names. Files from the task attempts that Spark accepted are then renamed, and the manifest is
written last. Readers rely on the manifest, so the archive is published atomically.

Tasks access the folder through PyArrow, so it can be on a shared disk, HDFS, S3 or GCS.
"""

import hashlib
import math
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tariffmill.joins import join_salted
from tariffmill.llm.batches import SLICE_BYTES, split_batches
from tariffmill.llm.documents import deduplicate_by_id, stage_without_broadcast
from tariffmill.llm.warc_records import Capture, RecordBuilder, members, parse_record
from tariffmill.operators.bloom import apply_bloom_filter
from tariffmill.sinks.folders import Folder
from tariffmill.workspace import (
    exists,
    qualify_path,
    create_scratch_dir,
    stage,
    staging_scope,
)

MANIFEST_DIR = "_manifest"
MANIFEST_SCHEMA = (
    "file string, shard int, n_records long, n_bytes long, sha256 string, "
    "first_url string, last_url string"
)
RECORD_SCHEMA = (
    "file string, offset long, record_type string, page_id long, url string, payload binary, "
    "payload_bytes long, payload_digest string, refers_to long"
)
# Length of the URL prefix used as the sort key, which caps the size of each shard bound.
SORT_KEY_LENGTH = 200
SAMPLES_PER_SHARD = 16

_SHARDED_RECORD_SCHEMA = (
    "shard int, key string, page_id long, is_revisit boolean, record binary"
)

ShardBounds = list[tuple[str, int]]


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime = datetime.fromtimestamp(0, UTC),
    file_bytes: int = 1_000_000_000,
    n_shards: int | None = None,
    min_revisit_bytes: int = 1000,
    level: int = 4,
) -> DataFrame:
    """Write a WARC record per page (``page_id``, ``url``, ``html``) and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response and the others as revisits of it. A file exceeds ``file_bytes`` only if a
    single record does. There are about ``n_shards`` shards, by default the square root of the
    total payload size in megabytes.

    A null ``html`` becomes an empty payload, long payloads are not truncated, and a missing URL is
    derived from the page id. Rows with a null id are dropped, rows are deduplicated by id, and
    other columns are ignored. Empty input produces an archive with no files. Raises
    ``FileExistsError`` if the folder holds a complete archive; a failed write can be retried in
    the same folder.
    """
    spark = pages.sparkSession
    if _is_archive_complete(spark, folder):
        raise FileExistsError(f"There is an archive at {folder} already")
    recorder = RecordBuilder(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}", level)
    payloads = _prepare_payloads(pages)
    with staging_scope(spark):
        captures = stage_without_broadcast(_build_captures(payloads))
        options = {
            "recorder": recorder,
            "bounds": _compute_shard_bounds(captures, n_shards),
        }
        responses = payloads.mapInArrow(
            partial(_build_response_records, **options), _SHARDED_RECORD_SCHEMA
        )
        duplicates = _find_duplicate_captures(
            captures.where(F.col("payload_bytes") >= min_revisit_bytes)
        )
        revisits = duplicates.mapInArrow(
            partial(_build_revisit_records, **options), _SHARDED_RECORD_SCHEMA
        )
        # Sort each revisit before its page's response so the writer keeps it, avoiding a join.
        sorted_records = (
            responses.unionByName(revisits)
            .repartitionById(len(options["bounds"]) + 1, "shard")
            .sortWithinPartitions("shard", "key", "page_id", F.desc("is_revisit"))
        )
        pending = Folder(qualify_path(spark, create_scratch_dir(spark, folder)))
        write_shard = partial(
            _write_shard_files,
            pending=pending,
            recorder=recorder,
            file_bytes=file_bytes,
        )
        manifest = stage(
            sorted_records.mapInArrow(
                write_shard, f"{MANIFEST_SCHEMA}, temporary string"
            )
        )
        pending.hand_over(
            manifest.select("temporary", "file"), Folder(qualify_path(spark, folder))
        )
        manifest.drop("temporary").write.json(
            f"{folder}/{MANIFEST_DIR}", mode="overwrite"
        )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file of a complete archive, with its size, SHA-256 and URL range."""
    if not _is_archive_complete(spark, folder):
        raise FileNotFoundError(f"There is no finished archive at {folder}")
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/{MANIFEST_DIR}/*.json")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's page records as :data:`RECORD_SCHEMA`, streaming one file per task.

    ``file`` and ``offset`` locate a record for random access. Reading fails if a record's digests
    do not match, or if a file is missing or does not match its checksum in the manifest.
    """
    manifest = read_manifest(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    read = partial(
        _read_files, folder=Folder(qualify_path(spark, folder)), schema=schema
    )
    return manifest.repartitionByRange(max(manifest.count(), 1), "file").mapInArrow(
        read, RECORD_SCHEMA
    )


def restore_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archived page's ``page_id``, ``url`` and ``html``, resolving revisit records.

    Files are read once, and only revisited payloads and a few Bloom filter false positives are
    shuffled. Pages are returned as they were stored: null ``html`` is empty, and the URL is
    percent-encoded or derived from the id. An archive with no files returns no rows.
    """
    records = stage_without_broadcast(read_archives(spark, folder))
    responses = records.where(F.isnull("refers_to"))
    revisits = records.where(F.isnotnull("refers_to")).drop("payload")
    revisited = apply_bloom_filter(
        responses, revisits.selectExpr("refers_to as page_id"), "page_id"
    )
    payloads = revisited.select(F.col("page_id").alias("refers_to"), "payload")
    pages = responses.unionByName(
        join_salted(revisits, payloads, "refers_to", salt_by="page_id")
    )
    return pages.select("page_id", "url", F.col("payload").cast("string").alias("html"))


def _is_archive_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{MANIFEST_DIR}/_SUCCESS")


def _prepare_payloads(pages: DataFrame) -> DataFrame:
    projected = pages.select(F.col("page_id").cast("long"), "url", "html")
    url = F.make_valid_utf8("url")
    return deduplicate_by_id(projected, "page_id", "html").select(
        "page_id",
        url.alias("url"),
        F.left(F.coalesce(url, F.lit("")), F.lit(SORT_KEY_LENGTH)).alias("key"),
        F.coalesce("html", F.lit("")).cast("binary").alias("text"),
    )


def _build_captures(payloads: DataFrame) -> DataFrame:
    """Replace each payload with its size and digests.

    SHA-1 is vulnerable to collision attacks, so SHA-256 is used as the deduplication key.
    """
    return payloads.withColumns(
        {
            "payload_bytes": F.octet_length("text").cast("long"),
            "digest": F.unhex(F.sha1("text")),
            "identity": F.unhex(F.sha2("text", 256)),
        }
    ).drop("text")


def _find_duplicate_captures(captures: DataFrame) -> DataFrame:
    """Return duplicate captures, each with the highest-id copy of its payload as ``original``."""
    originals = (
        captures.groupBy("identity")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("n_copies"),
        )
        .where(F.col("n_copies") > 1)
    )
    copies = join_salted(
        captures, stage_without_broadcast(originals), "identity", salt_by="page_id"
    )
    return copies.where(F.col("page_id") != F.col("original.page_id"))


def _compute_shard_bounds(captures: DataFrame, n_shards: int | None) -> ShardBounds:
    """Return the lower bound of every shard after the first, from a size-weighted page sample."""
    size = F.col("payload_bytes") + 500
    total_bytes = captures.agg(F.sum(size)).first()[0] or 0
    n_shards = n_shards or math.isqrt(total_bytes >> 20) + 1
    stride = max(total_bytes // (n_shards * SAMPLES_PER_SHARD), 1)
    sampled = captures.where(F.pmod(F.xxhash64("page_id"), F.lit(stride)) < size)
    keys = sorted(map(tuple, sampled.select("key", "page_id").collect()))
    return sorted(
        {keys[len(keys) * shard // n_shards] for shard in range(1, n_shards) if keys}
    )


def _build_response_records(
    batches: Iterable[pa.RecordBatch], recorder: RecordBuilder, bounds: ShardBounds
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        pages = zip(*(batch[name].to_pylist() for name in ("page_id", "url", "text")))
        yield _assign_shards(
            batch, [recorder.response(*page) for page in pages], bounds, False
        )


def _build_revisit_records(
    batches: Iterable[pa.RecordBatch], recorder: RecordBuilder, bounds: ShardBounds
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = (Capture(**row) for row in batch.select(Capture._fields).to_pylist())
        records = [
            recorder.revisit(page, page._replace(**original))
            for page, original in zip(pages, batch["original"].to_pylist())
        ]
        yield _assign_shards(batch, records, bounds, True)


def _assign_shards(
    pages: pa.RecordBatch, records: list[bytes], bounds: ShardBounds, is_revisit: bool
) -> pa.RecordBatch:
    keys = zip(pages["key"].to_pylist(), pages["page_id"].to_pylist())
    return pa.record_batch(
        {
            "shard": pa.array([bisect_right(bounds, key) for key in keys], pa.int32()),
            "key": pages["key"],
            "page_id": pages["page_id"],
            "is_revisit": pa.repeat(is_revisit, len(pages)),
            "record": pa.array(records, pa.binary()),
        }
    )


def _write_shard_files(
    batches: Iterable[pa.RecordBatch],
    pending: Folder,
    recorder: RecordBuilder,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write one shard's records and yield a manifest row for each file."""
    input_rows = (row for batch in batches for row in batch.to_pylist())
    rows = (next(group) for _, group in groupby(input_rows, itemgetter("page_id")))
    row, n_files = next(rows, None), 0
    while first_row := row:
        name = f"pages-{first_row['shard']:06d}-{n_files:06d}.warc.gz"
        temp_name = uuid.uuid4().hex
        warcinfo = recorder.info(name)
        digest = hashlib.sha256(warcinfo)
        n_bytes = len(warcinfo)
        n_records = 0
        with pending.create(temp_name) as file:
            file.write(warcinfo)
            while row and (
                row is first_row or n_bytes + len(row["record"]) <= file_bytes
            ):
                n_bytes += file.write(row["record"])
                digest.update(row["record"])
                last_row, row, n_records = row, next(rows, None), n_records + 1
        n_files += 1
        yield pa.record_batch(
            {
                "file": [name],
                "shard": pa.array([first_row["shard"]], pa.int32()),
                "n_records": [n_records],
                "n_bytes": [n_bytes],
                "sha256": [digest.hexdigest()],
                "first_url": [first_row["key"]],
                "last_url": [last_row["key"]],
                "temporary": [temp_name],
            }
        )


def _read_files(
    batches: Iterable[pa.RecordBatch], folder: Folder, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        for offset, member in members(
            _read_verified_chunks(folder, entry["file"], entry["sha256"])
        ):
            if record := parse_record(member):
                rows.append(
                    {"file": entry["file"], "offset": offset, **record._asdict()}
                )
                n_bytes += len(member)
            if n_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_verified_chunks(folder: Folder, name: str, sha256: str) -> Iterator[bytes]:
    digest = hashlib.sha256()
    for chunk in folder.chunks(name):
        digest.update(chunk)
        yield chunk
    if digest.hexdigest() != sha256:
        raise ValueError(f"{name} is not the file that the manifest describes")
