"""Column expressions for Harmonized System product codes and chapter numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tariffmill.functions.text import to_ascii_digits, is_true, is_full_match

CODE_LENGTH = 9


def assemble_code(major: Column, minor: Column) -> Column:
    """Concatenate the two code parts without dots: ``7214.99`` and ``110`` give ``721499110``."""
    return F.replace(F.concat(major, minor), F.lit("."), F.lit(""))


def code_prefix(code: Column | str, length: int) -> Column:
    """Return the first ``length`` characters, or the whole code if it is shorter."""
    return F.substring(code, 1, length)


def chapter_of(code: Column | str) -> Column:
    """Return the code's chapter (its first two characters)."""
    return code_prefix(code, 2)


def heading_of(code: Column | str) -> Column:
    """Return the code's heading (its first four characters)."""
    return code_prefix(code, 4)


def has_product_length(code: Column) -> Column:
    """Check whether the code is nine characters long, distinguishing products from subtotals."""
    return F.length(code) == CODE_LENGTH


def is_digit_code(code: Column) -> Column:
    """Check whether the code is nine Unicode digits, including full-width ones. False for null."""
    return is_true(is_full_match(code, rf"\p{{Nd}}{{{CODE_LENGTH}}}"))


def is_ascii_code(code: Column) -> Column:
    """Check whether the code is nine ASCII digits. False for null."""
    return is_true(is_full_match(code, f"[0-9]{{{CODE_LENGTH}}}"))


def zero_pad_two_digits(number: Column) -> Column:
    """Format a number as a string, zero-padded to at least two digits."""
    return F.when(number.isNotNull(), F.format_string("%02d", number))


def chapter_from_label(label: Column) -> Column:
    """Parse a chapter label into a zero-padded chapter number.

    Both ``第1類`` and ``第１類`` give ``01``. Text in any other format is returned unchanged.
    """
    digits = F.regexp_extract(to_ascii_digits(label), r"\A第([0-9]+)類\z", 1)
    return F.coalesce(zero_pad_two_digits(digits.try_cast("bigint")), label)
