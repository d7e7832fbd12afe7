"""Reading the stored tables and text files, and writing the job outputs."""

from waymark.sources.tables import REGION_CODES, read_table, region_seed, regions_from_table
from waymark.sources.text_files import line_scan
from waymark.sources.sinks import (
    append_details_files,
    replace_details_files,
    write_entries_files,
    write_places_csv,
    write_keyed_table,
)

__all__ = [
    "REGION_CODES",
    "read_table",
    "region_seed",
    "regions_from_table",
    "line_scan",
    "append_details_files",
    "replace_details_files",
    "write_entries_files",
    "write_places_csv",
    "write_keyed_table",
]
