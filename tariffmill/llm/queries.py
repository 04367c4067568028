"""Queries that run each operator with its standard settings on the tables in a data directory.

The directory contains these Parquet tables: ``documents`` (``doc_id``, ``text``, ``lang``,
``source``), ``labels`` (``doc_id``, ``toxic``), ``embeddings`` (``vec_id``, ``embedding``),
``pages`` (``page_id``, ``url``, ``html``) and ``benchmark`` (``item_id``, ``text``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmill.llm.backoff import compute_backoff_scores
from tariffmill.llm.collocations import rank_collocations, count_phrases
from tariffmill.llm.documents import select_valid_texts, read_table
from tariffmill.llm.jaccard import cluster_near_duplicates
from tariffmill.llm.licenses import scan_licenses
from tariffmill.llm.lines import build_keep_bitmaps, filter_lines_by_bitmap
from tariffmill.llm.mixing import mix_sources
from tariffmill.llm.neighbours import build_index, search_index
from tariffmill.llm.packing import tokenize_and_chunk, pack_pieces
from tariffmill.llm.quality import apply_quality_rules
from tariffmill.llm.recipe import LEVEL_NAMES, build_mixture_levels
from tariffmill.llm.search import search_documents
from tariffmill.llm.suffixes import remove_duplicate_passages
from tariffmill.llm.toxicity import score_toxicity, train_toxicity
from tariffmill.llm.warc import read_archives, write_archives
from tariffmill.workspace import resolve_output_dir


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality filter result, with its counts and failed rules."""
    evaluated = apply_quality_rules(read_table(spark, data_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A third are ``held_out`` and excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents by the recipe's weights, using the corpus word count as the budget."""
    samples = mix_sources(
        read_table(spark, data_dir, "documents"), build_mixture_levels(), max_epochs=2
    )
    level_cols = (
        F.col("path")[depth].alias(name) for depth, name in enumerate(LEVEL_NAMES)
    )
    return samples.select("doc_id", *level_cols, "n_tokens", "epoch", "draw")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "license", "dice", "licenses")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1,024 tokens, chunking long documents."""
    return pack_pieces(tokenize_and_chunk(read_table(spark, data_dir, "documents")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated passages of 50 or more words, and the spans removed."""

    def count_span_words(spans_col: str) -> Column:
        zero = F.lit(0).cast("long")
        return F.aggregate(
            spans_col, zero, lambda acc, span: acc + span["stop"] - span["start"]
        )

    return remove_duplicate_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.size("repeated") > 0).alias("has_repeats"),
        "n_words",
        count_span_words("repeated").alias("n_repeated_words"),
        count_span_words("removed").alias("n_removed_words"),
        "repeated",
        "removed",
        F.sha2("text", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents and hash each document's remaining text."""
    docs = read_table(spark, data_dir, "documents")
    digest = F.sha2(
        filter_lines_by_bitmap(F.col("text"), F.col("keep_bitmap")), 256
    ).alias("kept_sha256")
    with_bitmaps = select_valid_texts(docs).join(build_keep_bitmaps(docs), "doc_id")
    return with_bitmaps.select("doc_id", "n_lines", "n_dropped", digest)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model of the corpus."""
    return compute_backoff_scores(read_table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 2,000 collocations of two to four words in each language."""
    return rank_collocations(count_phrases(read_table(spark, data_dir, "documents")))


def archived_pages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files under ``warc/``, then read back the record metadata."""
    warc_dir = f"{resolve_output_dir(spark, output_dir)}/warc"
    write_archives(read_table(spark, data_dir, "pages"), warc_dir)
    metadata_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return read_archives(spark, warc_dir).select(*metadata_cols, "file", "offset")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    docs, items = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return search_documents(docs, items, k=20)
