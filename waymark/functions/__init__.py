"""Column expressions used by the operators. All of them stay inside the JVM."""

from waymark.functions.text import collapse_blanks, squeeze, drop_final_cr
from waymark.functions.markup import (
    LISTING_MARKER,
    listing_url,
    listing_entry,
    link_target,
    page_name,
    page_address,
    listing_lines,
)
from waymark.functions.records import (
    split_field,
    clean_field,
    clean_name,
    serialise_details,
    pipe_fields,
    unquote_field,
)
from waymark.functions.replies import (
    REPLY_SCHEMA,
    COUNTY_TAG,
    STATE_TAG,
    admin_area,
    normalised_address,
)
from waymark.functions.csvfmt import csv_field, csv_line, float_text, quoted_list, types_literal

__all__ = [
    "collapse_blanks",
    "squeeze",
    "drop_final_cr",
    "LISTING_MARKER",
    "listing_url",
    "listing_entry",
    "link_target",
    "page_name",
    "page_address",
    "listing_lines",
    "split_field",
    "clean_field",
    "clean_name",
    "serialise_details",
    "pipe_fields",
    "unquote_field",
    "REPLY_SCHEMA",
    "COUNTY_TAG",
    "STATE_TAG",
    "admin_area",
    "normalised_address",
    "csv_field",
    "csv_line",
    "float_text",
    "quoted_list",
    "types_literal",
]
