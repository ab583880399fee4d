"""Column expressions for cleaning raw text fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation under which codes and names compare: case- and accent-insensitive,
# spaces significant.
MATCH_COLLATION = "UNICODE_CI_AI"

# A number is digits with an optional sign and decimal fraction, nothing else.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
BLANK_OR_NUMBER_PATTERN = r"^([+-]?[0-9]+(\.[0-9]+)?)?\z"

DASH_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# YYYY-MM-DD or YYYY/MM/DD, the same separator twice.
DAY_PATTERN = r"^[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}\z"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for NULL or the empty string."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def is_number(c: Column | str) -> Column:
    """True when the text is a plain decimal number; NULL for NULL input."""
    return col(c).rlike(NUMBER_PATTERN)


def _rounded(number: Column) -> Column:
    """A number's text rounded half up to an int, NULL when out of range.

    Half-up rounding only depends on the first fractional digit, so the text is
    cut after it; the cut value fits a long-backed decimal(18,1), which keeps
    the arithmetic exact without BigDecimal.
    """
    point = F.instr(number, ".")
    head = F.when(point > 0, F.substring(number, F.lit(1), point + 1)).otherwise(number)
    return F.round(head.try_cast("decimal(18,1)"), 0).try_cast("int")


def _fits_int(number: Column) -> Column:
    """True when a number's text, or a blank, is within an int's range; short texts need no arithmetic."""
    return (F.length(number) < 10) | _rounded(number).isNotNull()


def is_int_number(c: Column | str) -> Column:
    """True when the text is a number that fits an int once rounded; NULL for NULL input."""
    c = col(c)
    return is_number(c) & _fits_int(c)


def blank_or_number(c: Column | str) -> Column:
    """True when the field is blank or a number that fits an int; never NULL."""
    text = blank_to_empty(c)
    return text.rlike(BLANK_OR_NUMBER_PATTERN) & _fits_int(text)


def round_half_up_int(c: Column | str, checked: bool = False) -> Column:
    """Round a numeric text half up to an int; NULL for blank or out-of-range text.

    ``checked`` skips the format test for text already validated as blank or a number.
    """
    c = col(c)
    return F.when(~is_blank(c) if checked else is_number(c), _rounded(c))


def blank_to_zero_int(c: Column | str, checked: bool = False) -> Column:
    """Blank becomes 0; a number rounds half up."""
    c = col(c)
    return F.when(is_blank(c), F.lit(0)).otherwise(round_half_up_int(c, checked))


def blank_to_null_int(c: Column | str, checked: bool = False) -> Column:
    """Blank becomes NULL; a number rounds half up."""
    return round_half_up_int(c, checked)


def parse_day(c: Column | str, allow_slashes: bool = True, checked: bool = False) -> Column:
    """The calendar day written YYYY-MM-DD (or YYYY/MM/DD), NULL when not a real day.

    The format is tested by one pattern; the text is then cast, which yields
    NULL for a day that does not exist (2020-02-30). ``checked`` skips the
    pattern for text already known to match it.
    """
    c = col(c)
    if not allow_slashes:
        cast = c.try_cast("date")
        return cast if checked else F.when(c.rlike(DASH_DATE_PATTERN), cast)
    cast = F.replace(c, F.lit("/"), F.lit("-")).try_cast("date")
    return cast if checked else F.when(c.rlike(DAY_PATTERN), cast)


def flag_is_y(c: Column | str) -> Column:
    """True only for the exact text 'Y'."""
    return F.coalesce(col(c) == F.lit("Y"), F.lit(False))


def nonzero_flag(c: Column | str, checked: bool = False) -> Column:
    """True when the number is nonzero after rounding, NULL when blank."""
    return round_half_up_int(c, checked) != F.lit(0)


def blank_to_empty(c: Column | str) -> Column:
    """NULL becomes ''; other values stay as stored."""
    return F.coalesce(col(c), F.lit(""))


def match_key(c: Column | str) -> Column:
    """The text under the matching collation, for equality joins and grouping."""
    return F.collate(col(c), MATCH_COLLATION)


def first_failing(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first check that fails, or NULL when all pass."""
    expr = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        expr = F.when(~ok, F.lit(name)).otherwise(expr)
    return expr
