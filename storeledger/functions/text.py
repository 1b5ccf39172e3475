"""Whitespace handling for layout-preserving report text.

Report lines keep their column layout as runs of spaces, tabs and no-break
spaces.  "White space" here is the Unicode set that Python's ``str.isspace``
uses; it is spelled out as an explicit character class so that trimming and
splitting give the same result on every JVM, without Unicode-mode regexes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: tab, line feed, vertical tab, form feed, carriage return,
# the four information separators, space, next line, no-break space, ogham space
# mark, the en quad to hair space range, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a Java regex character class.
WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
# A run of two or more white-space characters separates report columns.
COLUMN_GAP = WS + "{2,}"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, keep inner spacing."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def compact_upper(col: Column) -> Column:
    """Upper-case and collapse every white-space run to a single space."""
    return strip_ws(F.regexp_replace(F.upper(col), WS + "+", " "))


def first_column(col: Column) -> Column:
    """Text before the first run of two or more white-space characters."""
    return strip_ws(F.split(col, COLUMN_GAP, 2).getItem(0))


def second_column(col: Column) -> Column:
    """Text between the first and the second column gap, null if there is none."""
    parts = F.split(col, COLUMN_GAP, 3)
    return F.when(F.size(parts) >= 2, strip_ws(parts.getItem(1)))
