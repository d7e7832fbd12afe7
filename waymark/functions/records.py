"""Details records: the three-field ``"url"|"name"|"address"`` lines.

Two readings exist. The clean step splits naively (``::`` and ``|`` are both
delimiters, quotes protect nothing) and then strips quotes and blanks. The
geocode step reads the same lines as quoted, pipe-delimited CSV.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waymark.functions.text import squeeze

# Everything up to and including the last occurrence of this is a linked town
# prefix left in the name field of old records.
NAME_PREFIX_END = "a>:"

# One field of a quoted, pipe-delimited line, preceded by its delimiter. The
# line is matched with a leading "|" so that every match is non-empty and each
# starts where the previous one ended. A quoted field runs to its closing quote
# ("" is a literal quote, | is text) and then on to the next delimiter; an
# unclosed quote runs to the end of the line. Possessive quantifiers keep the
# matcher linear on long fields.
PIPE_FIELD = r'\|("(?:[^"]++|"")*+(?:"[^|]*+)?|[^|]*+)'
QUOTED_BODY = r'^"((?:[^"]++|"")*+)'
QUOTED_HEAD = r'^"(?:[^"]++|"")*+"?'


def split_field(line: Column, n: int) -> Column:
    """Field ``n`` (1-based) of a naively split record.

    ``::`` is first replaced by ``|``, left to right. A line with no delimiter is
    returned whole for every ``n``; a missing field is ''.
    """
    piped = F.replace(line, F.lit("::"), F.lit("|"))
    return F.when(piped.contains("|"), F.split_part(piped, F.lit("|"), F.lit(n))).otherwise(line)


def clean_field(col: Column) -> Column:
    """Delete every double quote, collapse blank runs and trim spaces."""
    return squeeze(F.replace(col, F.lit('"'), F.lit("")))


def clean_name(col: Column) -> Column:
    """Drop a name's prefix through its last ``a>:``, then clean it as any field."""
    return clean_field(F.substring_index(col, NAME_PREFIX_END, -1))


def serialise_details(url: Column, name: Column, address: Column) -> Column:
    """Always-quoted, pipe-delimited record; inner quotes are not escaped."""
    return F.concat(F.lit('"'), url, F.lit('"|"'), name, F.lit('"|"'), address, F.lit('"'))


def pipe_fields(line: Column) -> Column:
    """Raw (still quoted) fields of a pipe-delimited line, as an array."""
    return F.regexp_extract_all(F.concat(F.lit("|"), line), F.lit(PIPE_FIELD), 1)


def unquote_field(field: Column) -> Column:
    """Value of one raw field.

    An unquoted field is kept as written. A quoted one loses its quotes, ``""``
    becomes ``"``, and text after the closing quote is appended as written.
    """
    body = F.replace(F.regexp_extract(field, QUOTED_BODY, 1), F.lit('""'), F.lit('"'))
    rest = F.regexp_replace(field, QUOTED_HEAD, "")
    return F.when(field.startswith('"'), F.concat(body, rest)).otherwise(field)
