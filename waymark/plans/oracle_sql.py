"""The DuckDB twins of the named queries.

Each ``<name>.sql`` beside this module states, in DuckDB SQL over the stored
tables (one view per table name), what query ``<name>`` returns. The tests run
both and compare. Queries whose output is approximate or open have no twin;
streaming and stateful queries share the twin of the batch query whose final
result they must equal.
"""

import os
import re

_HERE = os.path.dirname(__file__)

# Streaming and incremental queries whose final result equals a batch query.
SAME_RESULT_AS = {
    "clean_stream": "clean_details",
    "geocode_stream": "geocode_places",
    "detail_capture_stream": "detail_page_fields",
    "harvest_stream": "harvest_details",
    "response_cache_upsert": "resolved_addresses",
}


def sql_for(name: str) -> str:
    """SQL text of query ``name`` (or of the batch query it must equal).

    A line ``{other}`` stands for the SQL of query ``other``.
    """
    name = SAME_RESULT_AS.get(name, name)
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return re.sub(r"^\{(\w+)\}$", lambda other: sql_for(other[1]), f.read(), flags=re.M)


def all_sql() -> dict:
    """Every query name with its SQL."""
    names = sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
    out = {n: sql_for(n) for n in names}
    for stream, batch in SAME_RESULT_AS.items():
        if batch in out:
            out[stream] = out[batch]
    return out
