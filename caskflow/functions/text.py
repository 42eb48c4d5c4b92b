"""Text cleaning expressions.

Names and descriptions arrive padded with spaces, tabs and no-break spaces. Spark's
``trim`` removes only the space character, so outer whitespace is stripped with a
regular expression over the full whitespace set below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts: the Unicode White_Space characters
# plus the ASCII file, group, record and unit separators (0x1C-0x1F).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a regular-expression class; the \x{...} form reads the same in Java
# and RE2 regular expressions.
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]"

_OUTER_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# A plain decimal number: optional sign, digits, and optionally a point and digits.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing whitespace of every kind."""
    return F.regexp_replace(_col(c), _OUTER_WHITESPACE, "")


def collapse_whitespace(c: str | Column) -> Column:
    """Strip, then turn each inner whitespace run into one space."""
    return F.regexp_replace(strip_whitespace(c), f"{WHITESPACE_CLASS}+", " ")


def text_key(c: str | Column) -> Column:
    """Group-key form of a text value: trailing spaces do not distinguish values."""
    return F.rtrim(_col(c))


def is_plain_number(c: str | Column) -> Column:
    """True when the stripped text is a plain decimal number; false for null."""
    return F.coalesce(strip_whitespace(c).rlike(PLAIN_NUMBER), F.lit(False))


def parse_plain_number(c: str | Column, to_type: str = "decimal(15,4)") -> Column:
    """The number a text denotes, or null when it is not a plain decimal number."""
    stripped = strip_whitespace(c)
    return F.when(stripped.rlike(PLAIN_NUMBER), stripped.try_cast(to_type))
