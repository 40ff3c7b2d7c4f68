"""Text cleaning expressions.

Till and loyalty text arrives raw: padded, with a leading no-break space,
blank, or carrying the literal token ``'null'``.  Each analysis cleans only
what it needs, so these helpers are small, composable and JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space (U+2000-U+200A), line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# The stand-in the source systems write for a missing value.
NULL_TOKEN = "null"

# Shown for missing or blank values on display pages.
DISPLAY_MISSING = "N/A"

# Label for a missing categorical value (stored NULL or join miss).
MISSING_LABEL = "None"

# A finite decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), and an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def rtrim_spaces(c: Column) -> Column:
    """Remove trailing U+0020 only, the way a padded CHAR key compares."""
    return F.rtrim(c)


def display_text(c: Column) -> Column:
    """Strip white space; NULL or empty becomes 'N/A'; 'null' is kept."""
    s = strip_ws(c.cast("string"))
    return F.coalesce(F.nullif(s, F.lit("")), F.lit(DISPLAY_MISSING))


def category_label(c: Column) -> Column:
    """Stripped text label; NULL (stored or join miss) becomes 'None'."""
    return F.coalesce(strip_ws(c.cast("string")), F.lit(MISSING_LABEL))


def text_to_number(c: Column) -> Column:
    """Parse stripped text as a finite decimal number, 0.0 for anything else."""
    s = strip_ws(c.cast("string"))
    v = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(finite, v).otherwise(F.lit(0.0))


def sql_chars(chars: str) -> str:
    """DuckDB expression spelling a set of characters with chr() calls."""
    return "(" + " || ".join(f"chr({ord(ch)})" for ch in chars) + ")"


# DuckDB spelling of WHITE_SPACE, used by the SQL statements kept beside
# each operator.
WHITE_SPACE_SQL = sql_chars(WHITE_SPACE)
