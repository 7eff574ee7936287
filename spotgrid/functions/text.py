"""Text normalisation of bidding-area codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: tab, line feed, vertical tab,
# form feed, carriage return, the separators U+001C..U+001F, space, next line,
# no-break space, ogham space mark, U+2000..U+200A, line and paragraph
# separators, narrow no-break space, medium mathematical space and
# ideographic space.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_space(text: Column) -> Column:
    """Remove Unicode white space (spaces, tabs, newlines, no-break spaces) at both ends."""
    return F.btrim(text, F.lit(PY_WHITESPACE))


def clean_area(text: Column) -> Column:
    """Canonical area code: stripped, then upper-cased ('  dk1 ' -> 'DK1', '  ' -> '')."""
    return F.upper(strip_space(text))
