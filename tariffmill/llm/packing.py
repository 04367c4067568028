"""Best-fit packing of documents into training sequences without unnecessary splits.

Only documents longer than a sequence are split (Ding et al., 2024), and each full-length piece
forms its own sequence. Shorter pieces are hash-partitioned into shards of a fixed expected size,
each packed by :mod:`~tariffmill.llm.bin_completion`. Packing shuffles lengths, not token ids.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffmill.llm.batches import (
    to_list_array,
    run_indices,
    concat_ranges,
    split_batches,
    run_start_offsets,
)
from tariffmill.llm.bin_completion import pack_by_bin_completion
from tariffmill.llm.documents import select_valid_texts
from tariffmill.llm.tokens import Encoder, read_tokenizer
from tariffmill.workspace import stage

PIECES_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
)
PLACEMENTS_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
# Larger batches mean fewer words have to be re-tokenized.
TOKENIZE_BATCH_BYTES = 8 << 20
# Full-length pieces need no packing, but still go through the shards to get a sequence id.
MAX_SHARD_ROWS = 1_000_000


def tokenize_and_chunk(
    docs: DataFrame,
    *,
    capacity: int = 1024,
    end_id: int = 2,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into pieces of at most ``capacity`` ids.

    All pieces except the first are full-length. Each row has the ``doc_id``, the ``piece`` index,
    the ``start`` offset in the document, the ``length``, the token ``ids`` and their CRC-32,
    computed over little-endian 32-bit integers.

    A null or empty text yields one piece containing only ``end_id``. Rows with a null id are
    dropped, and the rest are deduplicated by id. Other columns are ignored, and empty input
    produces empty output.
    """
    tokenizer_definition = read_tokenizer(tokenizer_file)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches, TOKENIZE_BATCH_BYTES):
            encoder = encoder or Encoder(tokenizer_definition)
            yield _build_piece_batch(
                batch["doc_id"], encoder.encode(batch["text"]), capacity, end_id
            )

    return select_valid_texts(docs).mapInArrow(chunk_batches, PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int = 1024,
    shard_pieces: int = 50_000,
    steps_per_piece: int = 10,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece from :func:`tokenize_and_chunk`.

    Every piece is placed, and the ``ids`` column is dropped. A sequence holds at most ``capacity``
    ids, with no gaps. Each shard's search has a budget of ``steps_per_piece`` for each of its
    roughly ``shard_pieces`` pieces, after which it uses the best packing found. Pieces of equal
    length are placed in document order.
    """
    metadata = stage(pieces.select("doc_id", "piece", "start", "length", "ids_crc32"))
    is_short = F.col("length") < capacity
    n_short, n_total, max_length = metadata.agg(
        F.count_if(is_short), F.count("*"), F.max("length")
    ).first()
    if (max_length or 0) > capacity:
        raise ValueError(
            f"A piece of {max_length} ids does not fit a sequence of {capacity}"
        )
    n_shards = max(1, -(-n_short // shard_pieces), -(-n_total // MAX_SHARD_ROWS))

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        sorted_shard = shard.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "piece")]
        )
        bins, offsets = _places(
            sorted_shard["length"].to_numpy(), capacity, steps_per_piece
        )
        placements = sorted_shard.drop_columns("shard")
        placements = placements.append_column(
            "sequence_id", pa.array(bins * n_shards + key[0].as_py())
        )
        return placements.append_column("offset", pa.array(offsets))

    sharded = metadata.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_shards))
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, PLACEMENTS_SCHEMA)


def build_sequences(pieces: DataFrame, placements: DataFrame) -> DataFrame:
    """Assemble one row per ``sequence_id``, with its ``ids``, ``doc_ids`` and piece ``offsets``."""
    joined = placements.join(
        pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"]
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return joined.groupBy("sequence_id").agg(
        F.flatten(sorted_pieces["ids"]).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _build_piece_batch(
    doc_ids: pa.Array, encoded_docs: list[np.ndarray], capacity: int, end_id: int
) -> pa.RecordBatch:
    end_token = np.array([end_id], np.uint32)
    ids = np.concatenate(
        [part for tokens in encoded_docs for part in (tokens, end_token)], dtype="<u4"
    )
    doc_lengths = np.array([len(tokens) + 1 for tokens in encoded_docs])
    n_pieces = -(-doc_lengths // capacity)
    doc_idx = run_indices(n_pieces)
    piece_idx = concat_ranges(0, n_pieces)
    ends = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
    lengths = np.minimum(ends, capacity)
    checksums = [
        zlib.crc32(piece) for piece in np.split(ids, run_start_offsets(lengths)[1:])
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids_crc32": pa.array(checksums, pa.int64()),
            "ids": to_list_array(ids.view("<i4"), lengths),
        }
    )


def _places(
    lengths: np.ndarray, capacity: int, steps_per_piece: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin index and offset of each piece. ``lengths`` must be sorted ascending."""
    short_lengths = lengths[lengths < capacity].tolist()
    bins = pack_by_bin_completion(
        short_lengths, capacity, steps_per_piece * len(short_lengths)
    )
    bins += [[capacity]] * (len(lengths) - len(short_lengths))
    packed_lengths = np.array([length for items in bins for length in items])
    items_per_bin = np.array([len(items) for items in bins])
    bin_idx = run_indices(items_per_bin)
    starts = run_start_offsets(packed_lengths)
    offsets = starts - starts[run_start_offsets(items_per_bin)][bin_idx]
    length_order = np.argsort(packed_lengths, kind="stable")
    return bin_idx[length_order], offsets[length_order]
