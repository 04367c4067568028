"""Pipeline from raw documents to packed training sequences, built on ``tariffmill.llm``.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All
but the last preserve the input columns. In every stage, text is processed without truncation, null
text is treated as empty, empty input produces empty output, and extra columns do not affect the
result regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tariffmill.llm.documents import deduplicate_by_id, read_table
from tariffmill.llm.jaccard import cluster_near_duplicates
from tariffmill.llm.lines import apply_bitmaps, build_keep_bitmaps
from tariffmill.llm.mixing import mix_sources
from tariffmill.llm.packing import build_sequences, tokenize_and_chunk, pack_pieces
from tariffmill.llm.recipe import build_mixture_levels
from tariffmill.llm.toxicity import DEFAULT_THRESHOLD, toxicity_score, train_toxicity
from tariffmill.workspace import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the ``labels`` table and keep documents below the threshold.

    Each row is scored independently by its most toxic passage, so duplicate rows and null ids are
    preserved.
    """
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity_score(model) < DEFAULT_THRESHOLD)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every occurrence of lines shared by many documents, and recompute ``n_chars``.

    Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``.
    """
    cleaned = apply_bitmaps(docs, build_keep_bitmaps(docs))
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Texts with no words form a single cluster. Ids are handled as in :func:`drop_common_lines`.
    """
    representatives = cluster_near_duplicates(docs).filter(
        F.col("doc_id") == F.col("class_id")
    )
    return deduplicate_by_id(docs).join(representatives, "doc_id", "left_semi")


def mix_to_weights(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    *,
    budget_words: int | None = None,
    max_epochs: int = 4,
) -> DataFrame:
    """Sample documents to match the recipe's mixture weights, returning one row per occurrence.

    The mixture size is ``budget_words``, which defaults to the word count of ``docs``. Documents
    from underrepresented sources are repeated up to ``max_epochs`` times, and documents with no
    words are never sampled. Ids are handled as in :func:`drop_common_lines`.
    """
    sampled = mix_sources(
        docs, build_mixture_levels(), budget_tokens=budget_words, max_epochs=max_epochs
    )
    unique_docs = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    return unique_docs.join(sampled.select("doc_id").hint("merge"), "doc_id").select(
        "row.*"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence.

    Rows that share a ``doc_id`` are occurrences of one document, which is tokenized once and packed
    once per ``epoch``. Rows with a null id are dropped, and empty text yields a single-token chunk.
    """
    chunks = stage(tokenize_and_chunk(docs).drop("ids"))
    placements = pack_pieces(chunks.join(docs.select("doc_id").hint("merge"), "doc_id"))
    epoch_window = Window.partitionBy("doc_id", "piece").orderBy(
        "sequence_id", "offset"
    )
    return placements.withColumn("epoch", F.row_number().over(epoch_window) - 1)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, **mixture: int) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    ``mixture`` holds keyword arguments for :func:`mix_to_weights`.
    """
    return _build_outputs(spark, sf_dir, mixture)["packing"]


def training_sequences(spark: SparkSession, sf_dir: str, **mixture: int) -> DataFrame:
    """Run the same stages as :func:`run` and return each training sequence's token ``ids``."""
    outputs = _build_outputs(spark, sf_dir, mixture)
    return build_sequences(tokenize_and_chunk(outputs["mixing"]), outputs["packing"])


def _build_outputs(
    spark: SparkSession, sf_dir: str, mixture: dict[str, int]
) -> dict[str, DataFrame]:
    outputs = {}
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        options = mixture if transform is mix_to_weights else {}
        outputs[name] = docs = stage(transform(spark, docs, sf_dir, **options))
    return outputs
