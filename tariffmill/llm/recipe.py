"""Default data mixture: sampling weights for each domain and each language within a domain."""

from pyspark.sql import functions as F

from tariffmill.llm.mixing import MixtureLevel

LEVEL_NAMES = ("domain", "lang", "source")
# Sources in each curated domain. Unlisted sources default to the "web" domain.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3", "src4"),
    "wikis": ("src5", "src6"),
    "forums": ("src7", "src8", "src9", "src10", "src11"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "books": 0.2, "wikis": 0.15, "forums": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.05


def build_mixture_levels() -> list[MixtureLevel]:
    """Build the domain/language/source hierarchy. Sources within a language have equal weight."""
    source = F.col("source").cast("string")
    domain_cases = (
        F.when(source.isin(*names), domain) for domain, names in DOMAIN_SOURCES.items()
    )
    return [
        MixtureLevel(F.coalesce(*domain_cases, F.lit("web")), DOMAIN_WEIGHTS),
        MixtureLevel(F.col("lang"), LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel(source),
    ]
