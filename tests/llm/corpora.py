"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmill.llm.documents import WORD_PATTERN
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "  spaced   out\ttext \r\n with ends  ",
    "no break and　wide spaces stay\x85inside\x1cwords",
    "日本語のテキスト 😀 İstanbul ΣΟΦΟΣ é \x00",
)
# Names that the operators use for output and internal columns.
CONFLICTING_COLUMNS = """
    score predicted kept n_words n_lines license licenses dice hash line position row rank count
    path epoch draw n_tokens budget seed start length piece offset block shard digest set_id
    class_id n_links keep_bitmap label toxic vector node width query_id
""".split()


def documents(
    spark: SparkSession, texts: Sequence[str | None], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with IDs starting at 0."""
    return make_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts))).repartition(
        partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own. They must not affect results."""
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def with_duplicate_and_null_ids(docs: DataFrame) -> DataFrame:
    """Return each document twice, plus a third copy with a null ``doc_id``."""
    return docs.unionByName(docs).unionByName(
        docs.withColumn("doc_id", F.lit(None).cast("long"))
    )


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random words, so that texts with different seeds share no passage."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def edited(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with new ones."""
    tokens, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{seed}x{position}"
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    """Split ``text`` into words."""
    return re.findall(WORD_PATTERN, text or "")


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_single_native_scan(df: DataFrame) -> None:
    """Assert that the physical plan has no shuffle, join or Python evaluation."""
    assert not re.search("Exchange|Join|Python|Arrow|Pandas", executed_plan(df))
