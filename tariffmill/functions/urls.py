"""Column expressions for building and parsing the tariff site's chapter URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SITE = "https://tariff.example/export"


def build_chapter_url(
    year: Column, month: Column, chapter: Column, base_url: str = DEFAULT_SITE
) -> Column:
    """Build the URL of a two-digit chapter in the edition for ``year`` and ``month``.

    The site's URL format has changed several times. Before 2022 most months share one edition.
    """
    edition_dir = (
        F.when(year >= 2022, F.format_string("%d_%02d_01", year, month))
        .when((year >= 2017) & (month == 4), F.format_string("%d_4", year))
        .when(year >= 2020, F.format_string("%d_1", year))
        .otherwise(year.cast("string"))
    )
    filename = F.when(
        year <= 2015, F.format_string("print_e%d01j_%s.htm", year, chapter)
    ).otherwise(F.format_string("print_j_%s.htm", chapter))
    return F.concat_ws(
        "/", F.lit(base_url.rstrip("/")), edition_dir, F.lit("data"), filename
    )


def chapter_from_url(url: Column) -> Column:
    """Extract the chapter by position: the two characters before the URL's ``.htm`` suffix."""
    return F.substring(F.right(url, F.lit(6)), 1, 2)
