"""Text clean-up for identifiers read from CSV uploads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of case ids and time text: space, tab, CR, LF.
BLANK_CLASS = "[ \\t\\r\\n]"


BLANKS = " \t\r\n"


def strip_blank(col: Column) -> Column:
    """Remove leading and trailing spaces, tabs, CR and LF (``trim`` only removes spaces)."""
    return F.btrim(col, F.lit(BLANKS))


def strip_blank_or_null(col: Column) -> Column:
    """Like :func:`strip_blank`, but an empty result becomes null."""
    stripped = strip_blank(col)
    return F.when(stripped != "", stripped)
