"""String column expressions: Unicode-aware trimming and strict number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts: ASCII controls \t \n \v \f \r,
# the separators U+001C-U+001F, space, U+0085, no-break space U+00A0, U+1680,
# U+2000-U+200A, line and paragraph separators U+2028/U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# A plain decimal number: optional sign, digits, optionally '.' and digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(c, rf"\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z", "")


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 only (tabs and other white space stay)."""
    return F.btrim(c, F.lit(" "))


def parse_decimal(c: Column) -> Column:
    """Read trimmed text as a DOUBLE when it is a plain decimal number, else NULL.

    Unlike a cast, text such as '1d', '1e3', 'NaN' or '5 4' is rejected. One
    anchored pattern both trims and validates, so each value is scanned once.
    """
    number = F.regexp_extract(c.cast("string"), rf"\A{WHITESPACE_CLASS}*([+-]?[0-9]+(?:\.[0-9]+)?){WHITESPACE_CLASS}*\z", 1)
    return F.when(number != "", number.try_cast("double"))
