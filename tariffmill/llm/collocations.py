"""Collocation extraction from exact n-gram counts stored in counting quotient filters.

1. Texts are tokenized once, into blocks that are each dictionary-encoded with a local vocabulary.
2. Frequent words get a global id. Ids are joined to the blocks, so the vocabulary size is not
   limited. A phrase that contains an infrequent word cannot be frequent, and is not counted.
3. Each block counts its n-grams in filters. These are sharded by the leading bits of their
   quotients and merged across blocks, in as many rounds as needed to bound fan-out and fan-in.
4. Frequent n-grams are read from the merged filters, then decoded and scored using joins.

A word or phrase has at most one entry per block and filter, regardless of its frequency.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffmill.llm.batches import to_list_array, matrix_to_list_array, split_batches
from tariffmill.llm.documents import stage_without_broadcast, sanitize_text
from tariffmill.llm.quotient_filter import KeyCode, QuotientFilter, Tally, merge
from tariffmill.llm.ranking import top_rows
from tariffmill.llm.terms import split_terms

UNKNOWN_LANGUAGE = "und"
# Word separators in addition to the space, and phrase delimiters in addition to the line feed.
WORD_SEPARATORS = "\t"
PHRASE_DELIMITERS = ".,;:!?\x0b\x0c\r"
# The maximum score, reached when both parts of a phrase only ever occur together.
SCORE_SCALE = 1_000_000

_NO_WORD_ID = 0
_BLOCKS_SCHEMA = "langs array<string>, words array<string>, counts array<long>, n_codes long, codes binary"
_FILTERS_SCHEMA = (
    "n_ids long, lane long, shard long, first_quotient long, remainder_bytes long, "
    "occupied binary, run_ends binary, remainders binary, repeated binary, counters binary"
)


class ShardingConfig(NamedTuple):
    """Partitioning settings for n-gram counting. They do not affect the resulting counts.

    A block holds about ``block_bytes`` of text, and a merge handles at most about ``shard_grams``
    n-grams. A filter is split into at most ``2 ** fan_bits`` shards per round.
    """

    block_bytes: int = 12 << 20
    shard_grams: int = 1_500_000
    fan_bits: int = 8


class PhraseCounts(NamedTuple):
    """Counts per ``lang``: ``phrases`` has ``words`` and ``count``, ``totals`` the word total ``n``."""

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame,
    *,
    max_words: int = 4,
    min_count: int = 30,
    sharding: ShardingConfig = ShardingConfig(),
) -> PhraseCounts:
    """Count phrases of up to ``max_words`` words that occur at least ``min_count`` times per ``lang``.

    A-Z are lowercased. Phrases never span punctuation or line breaks, and overlapping occurrences
    are all counted. Rows are neither deduplicated nor truncated; ids and other columns are ignored.
    A null text is treated as empty and a null language as ``und``. Empty input produces empty
    counts.
    """
    language = F.coalesce(
        F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNKNOWN_LANGUAGE)
    )
    texts = docs.select(language.alias("lang"), sanitize_text().alias("text"))
    encoded = texts.mapInArrow(
        partial(_encode_blocks, block_bytes=sharding.block_bytes), _BLOCKS_SCHEMA
    )
    blocks = stage_without_broadcast(
        encoded.withColumn("block", F.monotonically_increasing_id())
    )

    entries = blocks.select(
        "block", F.posexplode(F.arrays_zip("langs", "words", "counts"))
    )
    block_words = entries.select("block", "pos", "col.*").toDF(
        "block", "code", "lang", "word", "n"
    )
    word_counts = stage_without_broadcast(
        block_words.groupBy("lang", "word").agg(F.sum("n").alias("count"))
    )
    vocabulary = stage_without_broadcast(
        _assign_word_ids(word_counts.filter(F.col("count") >= min_count))
    )
    max_word_id, n_grams = vocabulary.agg(F.max("word_id"), F.sum("count")).first()
    id_bits = (max_word_id or 1).bit_length()

    id_mappings = (
        block_words.join(vocabulary, ["lang", "word"])
        .groupBy("block")
        .agg(F.collect_list(F.struct("code", "word_id")).alias("known"))
    )
    mapped_blocks = blocks.select("block", "n_codes", "codes").join(
        id_mappings, "block"
    )
    shard_bits = ((n_grams or 0) // sharding.shard_grams).bit_length()
    ngrams = _count_frequent_ngrams(
        mapped_blocks, id_bits, shard_bits, sharding.fan_bits, max_words, min_count
    )
    unigrams = vocabulary.select("lang", F.array("word").alias("words"), "count")
    return PhraseCounts(
        stage_without_broadcast(
            unigrams.unionByName(_decode_ngrams(ngrams, vocabulary))
        ),
        word_counts.groupBy("lang").agg(F.sum("count").alias("n")),
    )


def rank_collocations(
    counts: PhraseCounts, *, top: int = 2000, absorbed_percent: int = 80
) -> DataFrame:
    """Return the ``top`` multi-word phrases per language, ranked by association strength.

    A phrase occurs ``a`` times. For each two-way split, its parts occur ``l`` and ``r`` times, and
    the score is their Dice coefficient in millionths, rounded down. The lowest-scoring split is
    used, with ties going to the first. A phrase is dropped if a single longer phrase accounts for
    at least ``absorbed_percent`` of its occurrences. ``rank`` orders by ``score`` descending, then
    ``a`` descending, then the phrase's bytes.
    """
    words, size = F.col("words"), F.size("words")
    phrases = counts.phrases.filter(size > 1).withColumnRenamed("count", "a")

    def join_part_count(splits: DataFrame, part: Column, count_col: str) -> DataFrame:
        part_counts = counts.phrases.select(
            "lang", words.alias("part"), F.col("count").alias(count_col)
        )
        return splits.withColumn("part", part).join(part_counts, ["lang", "part"])

    k = F.col("k")
    splits = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    splits = join_part_count(
        join_part_count(splits, F.slice(words, 1, k), "l"),
        F.slice(words, k + 1, size),
        "r",
    )
    score = F.call_function(
        "div", 2 * SCORE_SCALE * _to_decimal("a"), _to_decimal("l") + _to_decimal("r")
    )
    min_splits = splits.groupBy("lang", "words", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    )

    # A phrase is at least as frequent as any that contains it, so checking one-word extensions is enough.
    subphrase = F.explode(F.array(F.slice(words, 1, size - 1), F.slice(words, 2, size)))
    extensions = phrases.filter(size > 2).select("lang", subphrase.alias("words"), "a")
    max_extensions = extensions.groupBy("lang", "words").agg(F.max("a").alias("longer"))
    is_standalone = F.isnull("longer") | (
        100 * _to_decimal("longer") < absorbed_percent * _to_decimal("a")
    )
    standalone = min_splits.join(
        max_extensions.hint("merge"), ["lang", "words"], "left"
    ).filter(is_standalone)

    scored = standalone.select(
        "lang", F.array_join(words, " ").alias("phrase"), "a", "cut.*"
    )
    ranked = top_rows(scored, "lang", [F.desc("score"), F.desc("a"), "phrase"], top)
    return ranked.join(counts.totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _to_decimal(col_name: str) -> Column:
    return F.col(col_name).cast("decimal(20, 0)")


def _assign_word_ids(words: DataFrame) -> DataFrame:
    """Add a positive ``word_id``. Ids are interleaved across balanced hash buckets, leaving few gaps."""
    n_buckets = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64("lang", "word"), F.lit(n_buckets))
    row_number = F.row_number().over(Window.partitionBy(bucket).orderBy("lang", "word"))
    return words.withColumn("word_id", row_number.cast("long") * n_buckets + bucket)


def _decode_ngrams(ngrams: DataFrame, vocabulary: DataFrame) -> DataFrame:
    exploded = ngrams.select(
        "ids", "count", F.posexplode("ids").alias("place", "word_id")
    )
    return (
        exploded.join(vocabulary.drop("count"), "word_id")
        .groupBy("lang", "ids", "count")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias(
                "words"
            )
        )
        .drop("ids")
    )


def _count_frequent_ngrams(
    blocks: DataFrame,
    id_bits: int,
    shard_bits: int,
    fan_bits: int,
    max_words: int,
    min_count: int,
) -> DataFrame:
    """Return the ``ids`` and ``count`` of each frequent n-gram.

    Each round shards the filters on additional bits and merges those with the same shard and
    ``lane``, a salt derived from the block id. The number of lanes shrinks as the number of shards
    grows, so the number and size of merges are the same in every round.
    """

    def group_for_merge(filters: DataFrame, current_bits: int):
        keys = ("n_ids", "shard", "lane")
        lane = F.pmod("lane", F.lit(1 << (shard_bits - current_bits)))
        return (
            filters.withColumn("lane", lane)
            .repartition(1 << shard_bits, *keys)
            .groupBy(*keys)
        )

    current_bits = min(fan_bits, shard_bits)
    build_filters = partial(
        _build_block_filters,
        id_bits=id_bits,
        max_words=max_words,
        shard_bits=current_bits,
    )
    filters = blocks.withColumn("lane", F.xxhash64("block")).mapInArrow(
        build_filters, _FILTERS_SCHEMA
    )
    while current_bits < shard_bits:
        grouped, current_bits = group_for_merge(filters, current_bits), min(
            current_bits + fan_bits, shard_bits
        )
        filters = grouped.applyInArrow(
            _make_filter_resharder(id_bits, current_bits), _FILTERS_SCHEMA
        )

    def extract_frequent(group: pa.Table) -> pa.Table:
        codec, tally = _merged(group, id_bits)
        is_frequent = tally.counts >= min_count
        ids = codec.decode(tally.keys[is_frequent]).astype(np.int64)
        return pa.table(
            {"ids": matrix_to_list_array(ids), "count": tally.counts[is_frequent]}
        )

    return group_for_merge(filters, current_bits).applyInArrow(
        extract_frequent, "ids array<long>, count long"
    )


def _encode_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, with its (language, word) dictionary and its text as 1-based codes."""
    for batch in split_batches(batches, block_bytes):
        terms, segment_starts = split_terms(
            batch["text"], WORD_SEPARATORS, PHRASE_DELIMITERS
        )
        if not len(terms.codes):
            continue
        langs = batch["lang"].dictionary_encode()
        lang_codes = np.repeat(langs.indices.to_numpy().astype(np.int64), terms.counts)
        entries = pa.array(lang_codes << 32 | terms.codes).dictionary_encode()
        pairs = entries.dictionary.to_numpy()
        codes = entries.indices.to_numpy()
        encoded_text = np.insert(codes + 1, segment_starts, _NO_WORD_ID).astype("<i4")
        byte_planes = encoded_text.view(np.uint8).reshape(-1, 4).T.tobytes()
        vocab_size = np.array([len(pairs)])
        yield pa.record_batch(
            {
                "langs": to_list_array(langs.dictionary.take(pairs >> 32), vocab_size),
                "words": to_list_array(
                    terms.vocabulary.take(pairs & 0xFFFFFFFF), vocab_size
                ),
                "counts": to_list_array(np.bincount(codes), vocab_size),
                "n_codes": [len(encoded_text)],
                "codes": [pa.compress(byte_planes, "zstd", asbytes=True)],
            }
        )


def _build_block_filters(
    batches: Iterable[pa.RecordBatch], id_bits: int, max_words: int, shard_bits: int
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_struct_array()):
        ids = _to_global_word_ids(block)
        is_valid_start = ids != _NO_WORD_ID
        for n_ids in range(2, max_words + 1):
            is_valid_start = is_valid_start[:-1] & is_valid_start[1:]
            if len(starts := np.flatnonzero(is_valid_start)):
                codec = KeyCode(id_bits, n_ids)
                tally = Tally.of(
                    codec.encode([ids[starts + offset] for offset in range(n_ids)])
                )
                yield _serialize_filters(
                    tally, codec, block["lane"].as_py(), shard_bits
                )


def _to_global_word_ids(block: pa.StructScalar) -> np.ndarray:
    """Map a block's text to global word ids, using ``_NO_WORD_ID`` for delimiters and rare words."""
    byte_planes = pa.decompress(
        block["codes"].as_buffer(), 4 * block["n_codes"].as_py(), "zstd"
    )
    codes = (
        np.frombuffer(byte_planes, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()
    )
    local_codes, word_ids = (
        field.to_numpy() for field in block["known"].values.flatten()
    )
    code_to_id = np.full(codes.max() + 1, _NO_WORD_ID, np.uint64)
    code_to_id[local_codes + 1] = word_ids
    return code_to_id[codes]


def _serialize_filters(
    tally: Tally, codec: KeyCode, lane: int, shard_bits: int
) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [
            {
                "n_ids": codec.n_ids,
                "lane": lane,
                "shard": shard,
                **shard_filter._asdict(),
            }
            for shard, shard_filter in tally.filters(codec, shard_bits)
        ]
    )


def _merged(group: pa.Table, id_bits: int) -> tuple[KeyCode, Tally]:
    codec = KeyCode(id_bits, group["n_ids"][0].as_py())
    rows = group.select(QuotientFilter._fields).to_pylist()
    return codec, merge((QuotientFilter(**row) for row in rows), codec)


def _make_filter_resharder(id_bits: int, shard_bits: int):
    def merge_and_reshard(group: pa.Table) -> pa.Table:
        codec, tally = _merged(group, id_bits)
        return pa.table(
            _serialize_filters(tally, codec, group["lane"][0].as_py(), shard_bits)
        )

    return merge_and_reshard
