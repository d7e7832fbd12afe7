"""Address matching that tolerates spelling variants.

A live geocoder accepts "12 Main St" and "12 MAIN ST," alike; a table join does
not. This step keys both sides by ``normalised_address`` (upper case, letters
and digits only) so such variants meet, while an exact match always wins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.replies import normalised_address
from waymark.operators.joins import lookup_join

MATCH_COLUMNS = [
    "source",
    "region",
    "line_no",
    "address",
    "matched_address",
    "match",
    "status",
    "formatted_address",
    "lat",
    "lng",
    "types",
    "county",
    "state",
]

_FIELDS = ["status", "formatted_address", "lat", "lng", "types", "county", "state"]


def fuzzy_address_match(parsed: DataFrame, resolved: DataFrame) -> DataFrame:
    """Match every lookup row to a usable stored reply, exactly or by spelling key.

    ``parsed`` rows that are not malformed and have a non-empty address each
    give one row. ``match`` is 'exact' when the exact string has an 'ok' reply,
    else 'normalised' when some stored address with the same key has one (the
    latest such reply wins, then the larger ``response_id``), else NULL with the
    exact lookup's status ('no_response' when there is none).

    ``resolved`` needs ``address, response_id, fetched_at`` and the reply
    fields. The key side is reduced to one row per key before its join.
    """
    lookup = parsed.filter(~F.col("malformed") & (F.col("address") != "")).select(
        "source", "region", "line_no", "address", normalised_address(F.col("address")).alias("_key")
    )
    exact = resolved.select(
        "address", *[F.col(f).alias(f"_e_{f}") for f in _FIELDS]
    )
    usable = resolved.filter(F.col("status") == "ok").withColumn("_key", normalised_address(F.col("address")))
    usable = usable.filter(F.col("_key") != "")  # blank or only punctuation says nothing
    by_key = usable.groupBy("_key").agg(
        F.max(F.struct("fetched_at", "response_id", "address", *_FIELDS)).alias("_k")
    )
    exact = exact.withColumnRenamed("address", "_e_address")
    by_key = by_key.withColumnRenamed("_key", "_k_key")
    joined = lookup_join(lookup, exact, ["address"], ["_e_address"])
    joined = lookup_join(joined, by_key, ["_key"], ["_k_key"])
    is_exact = F.col("_e_status") == "ok"
    is_key = ~F.coalesce(is_exact, F.lit(False)) & F.col("_k").isNotNull()
    match = F.when(is_exact, F.lit("exact")).when(is_key, F.lit("normalised"))

    def pick(f: str):
        return F.when(is_key, F.col(f"_k.{f}")).otherwise(F.col(f"_e_{f}"))

    return joined.select(
        "source",
        "region",
        "line_no",
        "address",
        F.when(is_exact, F.col("address")).when(is_key, F.col("_k.address")).alias("matched_address"),
        match.alias("match"),
        F.coalesce(pick("status"), F.lit("no_response")).alias("status"),
        *[pick(f).alias(f) for f in _FIELDS[1:]],
    )
