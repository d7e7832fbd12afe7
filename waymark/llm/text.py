"""What counts as a word, and the columns built from it."""

import string
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of anything but space, tab, LF, VT, FF and CR.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it was."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for NULL or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for NULL."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """``text`` up to the end of its ``count``-th word, spacing kept."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.concat_ws("", F.slice(pieces, F.lit(1), count.cast("int")))


def slices(batch: pa.RecordBatch, column: str, unit: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in pieces whose ``column`` holds about ``unit`` characters or items."""
    length = pc.list_value_length if pa.types.is_list(batch[column].type) else pc.binary_length
    total = np.cumsum(length(batch[column]).fill_null(0).to_numpy())
    cuts = [0, *(np.flatnonzero(np.diff(total // unit)) + 1).tolist(), len(batch)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)
