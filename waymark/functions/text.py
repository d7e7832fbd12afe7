"""Whitespace rules shared by the harvest and clean steps.

"Blank" means space, tab and LF only. Carriage returns and no-break spaces are
ordinary characters and are kept.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK_RUN = r"[ \t\n]+"


def collapse_blanks(col: Column) -> Column:
    """Turn every run of spaces, tabs and LFs into one space (no trimming)."""
    return F.regexp_replace(col, BLANK_RUN, " ")


def squeeze(col: Column) -> Column:
    """Collapse blank runs, then trim spaces at both ends.

    Spark's ``trim`` removes only the space character, which is what is wanted
    here: after collapsing, no tab or LF is left at either end.
    """
    return F.trim(collapse_blanks(col))


def drop_final_cr(col: Column) -> Column:
    """Drop one carriage return at the end of a line read from a CRLF file."""
    return F.regexp_replace(col, r"\r\z", "")
