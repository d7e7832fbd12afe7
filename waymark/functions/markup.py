"""Cutting listing and detail pages of the attraction site.

The rules are line based, greedy and case-sensitive. Pages are split on LF
only; ``(?d)`` (UNIX_LINES) makes Java's ``.`` stop at LF and nowhere else, so
a CR stays part of a line.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waymark.functions.text import collapse_blanks, squeeze

# A listing line is an entry when it contains this marker.
LISTING_MARKER = "<li><span> <a href="

# Heading text: after the first <h1> of a line up to that line's last </h1.
NAME_PATTERN = r"(?d)<h1>(.*)</h1"
# Address text: after the first "Address:" of a line, at least one character,
# up to that line's last "</a></dd><dt>".
ADDRESS_PATTERN = r"(?d)Address:(.+)</a></dd><dt>"


def listing_url(base: str, region: Column) -> Column:
    """URL of a region's full listing: base, ``/location/``, lower-case code, ``/all``.

    The base ends in ``/``, so the URL holds ``//`` after the host, exactly as
    the crawler requested it.
    """
    return F.concat(F.lit(base), F.lit("/location/"), F.lower(region), F.lit("/all"))


def listing_lines(html: Column, marker: str = LISTING_MARKER) -> Column:
    """Array of the page's LF-separated lines that contain the listing marker."""
    lines = F.split(F.coalesce(html, F.lit("")), "\n")
    return F.filter(lines, lambda line: line.contains(marker))


def listing_entry(line: Column) -> Column:
    """Cut a listing line down to its entry.

    Keep what follows the last ``<strong>``, delete every ``:</strong>``, and cut
    before the first ``</a>``. A missing delimiter leaves the text whole.
    """
    after_town = F.substring_index(line, "<strong>", -1)
    return F.substring_index(F.replace(after_town, F.lit(":</strong>"), F.lit("")), "</a>", 1)


def link_target(entry: Column) -> Column:
    """Text after the entry's last ``<a href="``, cut before its first ``">``."""
    return F.substring_index(F.substring_index(entry, '<a href="', -1), '">', 1)


def page_name(html: Column) -> Column:
    """Attraction name of a detail page.

    Heading pieces of all lines are joined by one space, blank runs collapsed and
    the ends trimmed; then everything through the last ``</a>`` is dropped, so a
    linked town prefix goes and ``: Name`` stays.
    """
    pieces = F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(NAME_PATTERN), 1)
    return F.substring_index(squeeze(F.array_join(pieces, " ")), "</a>", -1)


def page_address(html: Column) -> Column:
    """Street address of a detail page.

    Each matching line gives what follows the last ``>`` of its address span;
    pieces are joined by LF, trailing LFs are dropped and blank runs collapse to
    one space. The ends are not trimmed.
    """
    pieces = F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(ADDRESS_PATTERN), 1)
    tails = F.transform(pieces, lambda m: F.substring_index(m, ">", -1))
    joined = F.regexp_replace(F.array_join(tails, "\n"), r"\n+\z", "")
    return collapse_blanks(joined)
