"""Track product code changes between consecutive yearly masters.

Only codes of nine ASCII digits are included, and ``''`` is treated as null.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffmill.functions.codes import heading_of, is_ascii_code
from tariffmill.functions.text import blank_to_null, char_ngrams, strip_indent
from tariffmill.operators.components import connected_components
from tariffmill.schemas import LEVELS
from tariffmill.workspace import stage

# Minimum similarity for linking a retired code to a candidate successor.
MIN_LINK_SIMILARITY = 0.3


def get_listed_codes(masters: DataFrame) -> DataFrame:
    """Return the year, code, levels and unit of the master rows that have a well-formed code."""
    detail_columns = (
        blank_to_null(F.col(column)).alias(column) for column in (*LEVELS, "unit2")
    )
    valid_masters = masters.filter(is_ascii_code(F.col("hs_code")))
    return valid_masters.select("edition_year", "hs_code", *detail_columns)


def diff_editions(masters: DataFrame) -> DataFrame:
    """Return the codes added, removed or changed since the previous year, if both have a master.

    A code may be listed several times, so its labels and its units are compared as sets: they
    differ if some value occurs in only one of the two years.
    """
    listed_codes = get_listed_codes(masters)
    facets = F.create_map(
        F.lit("labels"), F.to_json(F.array(*LEVELS)), F.lit("unit"), F.col("unit2")
    )
    facet_values = (
        listed_codes.select(
            "edition_year", "hs_code", F.explode(facets).alias("facet", "value")
        )
        .withColumn("age", F.explode(F.lit([0, 1])))
        .withColumn("edition_year", F.col("edition_year") + F.col("age"))
        .groupBy("edition_year", "hs_code", "facet", "value")
        .agg((F.min("age") == 0).alias("now"), (F.max("age") == 1).alias("before"))
    )

    def has_changed(facet: str) -> Column:
        in_one_year_only = (F.col("facet") == facet) & (F.col("now") != F.col("before"))
        return F.when(
            F.bool_or("now") & F.bool_or("before"), F.bool_or(in_one_year_only)
        )

    change_type = (
        F.when(~F.bool_or("before"), "added")
        .when(~F.bool_or("now"), "removed")
        .when(has_changed("labels") | has_changed("unit"), "changed")
    )
    code_changes = facet_values.groupBy("edition_year", "hs_code").agg(
        change_type.alias("change"),
        has_changed("labels").alias("labels_changed"),
        has_changed("unit").alias("unit_changed"),
    )
    years = listed_codes.select("edition_year").distinct()
    comparable_years = years.intersect(years.select(F.col("edition_year") + 1))
    return code_changes.filter(F.col("change").isNotNull()).join(
        comparable_years, "edition_year", "left_semi"
    )


def build_validity_ranges(masters: DataFrame) -> DataFrame:
    """Return one row per code and run of consecutive years with the same description and unit."""
    attributes = F.struct(
        F.concat_ws(" > ", *LEVELS).alias("description"),
        F.col("unit2").isNull().alias("lacks_unit"),
        "unit2",
    )
    # Gaps and islands: year minus rank is constant within a run of consecutive years.
    rank = F.row_number().over(
        Window.partitionBy("hs_code", "entry").orderBy("edition_year")
    )
    ranges = (
        get_listed_codes(masters)
        .groupBy("hs_code", "edition_year")
        .agg(F.min(attributes).alias("entry"))
        .withColumn("run", F.col("edition_year") - rank)
        .groupBy("hs_code", "entry", "run")
        .agg(
            F.min("edition_year").alias("valid_from"),
            F.max("edition_year").alias("valid_to"),
        )
    )
    is_current = F.col("valid_to") == masters.agg(F.max("edition_year")).scalar()
    return ranges.select(
        "hs_code",
        "valid_from",
        "valid_to",
        "entry.description",
        "entry.unit2",
        is_current.alias("is_current"),
    )


def find_successors(masters: DataFrame) -> DataFrame:
    """Match each retired code to similar new codes in the same heading.

    ``similarity`` is the Jaccard index of the character bigrams of their deepest labels. Codes
    are joined on bigram, so only pairs that share one are compared. ``rank`` orders a retired
    code's candidates by descending similarity.
    """
    label = strip_indent(F.coalesce(*reversed(LEVELS)))
    code_labels = get_listed_codes(masters).select(
        "edition_year", "hs_code", label.alias("label")
    )
    years_by_code = code_labels.groupBy("hs_code").agg(
        F.collect_set("edition_year").alias("years")
    )
    year = F.col("edition_year")
    new_or_retired_codes = (
        years_by_code.withColumn("edition_year", F.explode("years"))
        .select(
            "edition_year",
            "hs_code",
            (~F.array_contains("years", year - 1)).alias("is_new"),
            (~F.array_contains("years", year + 1)).alias("is_last"),
        )
        .filter(F.col("is_new") | F.col("is_last"))
    )
    bigrams = stage(
        code_labels.join(new_or_retired_codes, ["edition_year", "hs_code"])
        .withColumn("gram", F.explode(char_ngrams(F.col("label"), 2)))
        .drop("label")
        .distinct()
    )
    bigram_counts = bigrams.groupBy("edition_year", "hs_code").agg(
        F.count("*").alias("n_grams")
    )
    bigrams = bigrams.join(bigram_counts, ["edition_year", "hs_code"])

    def build_join_side(side: str, flag_col: str, change_year: Column) -> DataFrame:
        return bigrams.filter(flag_col).select(
            change_year.alias("edition_year"),
            heading_of("hs_code").alias("heading"),
            "gram",
            F.col("hs_code").alias(f"{side}_code"),
            F.col("n_grams").alias(f"n_{side}"),
        )

    n_common = F.count("*")
    pairs = (
        build_join_side("old", "is_last", year + 1)
        .join(
            build_join_side("new", "is_new", year), ["edition_year", "heading", "gram"]
        )
        .groupBy("edition_year", "old_code", "new_code")
        .agg(
            (n_common / (F.max("n_old") + F.max("n_new") - n_common)).alias(
                "similarity"
            )
        )
    )
    candidate_window = Window.partitionBy("edition_year", "old_code")
    rank = F.row_number().over(
        candidate_window.orderBy(F.desc("similarity"), "new_code")
    )
    return pairs.withColumn("rank", rank)


def build_code_families(
    masters: DataFrame, min_similarity: float = MIN_LINK_SIMILARITY
) -> DataFrame:
    """Assign each code a ``family``: the smallest code connected to it by successor links."""
    links = find_successors(masters).filter(F.col("similarity") >= min_similarity)
    components = connected_components(links, "old_code", "new_code").toDF(
        "hs_code", "component"
    )
    family = F.coalesce("component", "hs_code").alias("family")
    codes = get_listed_codes(masters).select("hs_code").distinct()
    return codes.join(components, "hs_code", "left").select("hs_code", family)


def with_family_sizes(code_families: DataFrame) -> DataFrame:
    """Add ``family_size`` to the result of :func:`build_code_families`."""
    members = stage(code_families)
    sizes = stage(members.groupBy("family").agg(F.count("*").alias("family_size")))
    return members.join(sizes, "family").select("hs_code", "family", "family_size")
