"""Quality rules: a table of thresholds compiled into one projection.

The measures follow the filters of Rae et al. (2021). All are built-in expressions of the text, so
the job is a single scan with no shuffle and no Python on the executors.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmill.functions.arrays import let
from tariffmill.llm.documents import WORD_PATTERN, sanitize_text, tokenize_words


class QualityRule(NamedTuple):
    """A text passes if its ``measure``, a count or a ratio, lies within the inclusive bounds."""

    measure: str
    minimum: float = float("-inf")
    maximum: float = float("inf")


COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_letter_words",
    "n_capitals",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)
# Each ratio's numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "letter_word_ratio": ("n_letter_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
BASE_RULES = (
    QualityRule("n_words", minimum=50),
    QualityRule("repeat_word_ratio", maximum=0.5),
)
RULES = (
    QualityRule("n_words", maximum=1_000_000),
    QualityRule("mean_word_length", 3, 12),
    QualityRule("symbol_ratio", maximum=0.1),
    QualityRule("stop_word_ratio", minimum=0.02),
    QualityRule("letter_word_ratio", minimum=0.8),
    QualityRule("capital_ratio", maximum=0.4),
    QualityRule("dup_line_ratio", maximum=0.3),
    QualityRule("bullet_line_ratio", maximum=0.9),
    QualityRule("ellipsis_line_ratio", maximum=0.3),
)
# The commonest function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was with be have
    der die das und ist den von zu mit nicht ein eine
    le la les de des et un une du est que pour
    el los las y en del por con una se es para
    """.split())
SYMBOL_PATTERN = "[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*+[-*•‣◦▪]"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*+$"


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the :data:`COUNTS` of each row's text, ``base_failed``, ``kept`` and ``failed_rules``.

    ``base_failed`` tells whether one of :data:`BASE_RULES` is broken, and ``kept`` that neither
    they nor ``rules`` are. ``failed_rules`` names the measures that are out of bounds.

    Only lines that hold a word count as lines. ``n_dup_lines`` are those equal to an earlier one,
    and ``n_repeat_words`` the words inside any three in a row that the text has twice or more.

    Every row is judged alone, so repeated rows and null ids stay. A null or empty text has counts
    and ratios of 0, and fails. A long one is counted whole. Input columns named like an added one
    are replaced, and an empty table gives no rows.
    """
    unknown = {rule.measure for rule in rules} - {*COUNT_COLUMNS, *RATIOS}
    if unknown:
        raise ValueError(f"Unknown measures: {sorted(unknown)}")
    failed = _failed_rule_names((*BASE_RULES, *rules))
    verdicts = {
        "base_failed": F.size(_failed_rule_names(BASE_RULES)) > 0,
        "kept": F.size(failed) == 0,
        "failed_rules": failed,
    }
    # Behind ``inline`` the text is measured once, even if a later filter asks about many counts.
    counts = F.inline(
        F.array(
            let(sanitize_text(), lambda text: _compute_text_counts(text, stop_words))
        )
    )
    return (
        docs.drop(*COUNT_COLUMNS, *verdicts).select("*", counts).withColumns(verdicts)
    )


def _failed_rule_names(rules: Sequence[QualityRule]) -> Column:
    names = (
        F.when(
            ~_metric_column(rule.measure).between(rule.minimum, rule.maximum),
            rule.measure,
        )
        for rule in rules
    )
    return F.array_distinct(F.array_compact(F.array(*names)))


def _metric_column(name: str) -> Column:
    return (
        F.coalesce(F.try_divide(*RATIOS[name]), F.lit(0.0))
        if name in RATIOS
        else F.col(name)
    )


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    spellings = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def how_many(items: Column, test: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(items, test))

    def measured(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": how_many(words, lambda word: word.isin(spellings)),
            "n_letter_words": how_many(words, lambda word: word.rlike(r"\p{L}")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_bullet_lines": how_many(
                lines, lambda line: line.rlike(BULLET_LINE_PATTERN)
            ),
            "n_ellipsis_lines": how_many(
                lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN)
            ),
        }
        return F.struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS)
        )

    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        tokenize_words(text),
        lambda words: let(worded_lines, lambda lines: measured(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Sort the three-word windows, so that equal ones are neighbours, and count what they cover."""
    n_windows = F.size(words) - 2
    parts = ("first", "second", "third")
    windows = F.arrays_zip(
        *(
            F.slice(words, start, n_windows).alias(part)
            for start, part in enumerate(parts, 1)
        ),
        F.sequence(F.lit(1), n_windows).alias("start"),
    )

    def covered(ordered: Column) -> Column:
        def equals_previous(index: Column) -> Column:
            first, second, third = (
                ordered[index][part] == F.get(ordered, index - 1)[part]
                for part in parts
            )
            return third & second & first

        def positions(index: Column) -> Column:
            starts = (ordered[index - 1]["start"], ordered[index]["start"])
            return F.array(*(start + step for start in starts for step in range(3)))

        repeats = F.filter(F.sequence(F.lit(0), n_windows - 1), equals_previous)
        return F.size(F.array_distinct(F.flatten(F.transform(repeats, positions))))

    return F.when(n_windows > 1, let(F.sort_array(windows), covered)).otherwise(0)
