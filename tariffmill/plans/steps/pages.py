"""Steps that parse raw page bytes into outline rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmill.functions import urls
from tariffmill.operators.outline import is_past_preamble, extract_outline_columns
from tariffmill.plans.pages import html_table_rows
from tariffmill.sources.inputs import Inputs
from tariffmill.sources.pages import limit_arrow_batch_size, decode_page


def page_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each page's content to an HTML string, or null if the fetch failed."""
    limit_arrow_batch_size(spark)
    pages = Inputs(spark, data_dir).pages_to_parse()
    return pages.select("page_id", decode_page(F.col("content")).alias("html"))


def chapter_from_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the chapter number from each page's URL."""
    chapter = urls.chapter_from_url(F.col("url"))
    return (
        Inputs(spark, data_dir)
        .pages()
        .select("page_id", "url", chapter.alias("chapter"))
    )


def skip_preamble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table rows that follow each page's title rows."""
    return html_table_rows(spark, data_dir).filter(is_past_preamble())


def outline_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first five cells of each body row into named columns, keeping caption rows."""
    return extract_outline_columns(html_table_rows(spark, data_dir))
