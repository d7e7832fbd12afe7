"""Geocode: give each details record coordinates, place types, county and state.

Stored geocoder replies stand in for live calls. ``resolve_replies`` reduces the
reply log to one resolved record per exact address string; ``resolve_rows``
joins parsed details rows to it and assigns each row a reject reason (NULL for
a place). Places and rejects are two filters of that one DataFrame, so every
input row lands in exactly one of them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.replies import COUNTY_TAG, REPLY_SCHEMA, STATE_TAG, admin_area
from waymark.operators.carry import carry_forward
from waymark.operators.joins import lookup_join

PLACE_COLUMNS = [
    "name",
    "formatted_address",
    "lat",
    "lng",
    "types",
    "county",
    "state",
    "url",
]

RESOLVED_COLUMNS = [
    "address",
    "response_id",
    "status",
    "formatted_address",
    "lat",
    "lng",
    "types",
    "county",
    "state",
    "n_candidates",
]

# Fields of a resolved reply, in the order they rank after the choice keys.
REPLY_FIELDS = [
    "status",
    "formatted_address",
    "lat",
    "lng",
    "types",
    "county",
    "state",
    "n_candidates",
    "carry_county",
    "carry_state",
    "state_code",
]

REASONS = ["malformed_row", "invalid_address", "no_response", "no_result", "incomplete_result"]


def reply_outcome(geo_responses: DataFrame) -> DataFrame:
    """Parse every stored call where it is scanned.

    Adds ``has_reply, status, formatted_address, lat, lng, types, county, state,
    n_candidates`` plus ``carry_county, carry_state``: the admin areas a row
    would pass on in carry mode, set whenever the first candidate has
    coordinates, types and components even if it lacks a formatted address.
    A reply has to be one JSON list as a whole: text after it or single quotes make
    it invalid. It is parsed inside a list of its own, which such text would break.
    The first candidate is then read by itself, whatever stands after it.
    """
    resp = F.col("response")
    calls = geo_responses.withColumn("_json", F.try_parse_json(F.concat(F.lit("["), resp, F.lit("]"))))
    alone = F.size(F.try_variant_get("_json", "$", "array<variant>")) == 1
    calls = calls.withColumn("_list", F.when(alone, F.try_variant_get("_json", "$[0]", "array<variant>")))
    calls = calls.withColumn("_first", F.from_json(F.to_json(F.get("_list", F.lit(0))), REPLY_SCHEMA.elementType))
    n = F.when(F.col("_list").isNotNull(), F.size("_list"))
    first = F.col("_first")
    lat = first["geometry"]["location"]["lat"]
    lng = first["geometry"]["location"]["lng"]
    comps = first["address_components"]
    passes_on = n.isNotNull() & (n > 0) & lat.isNotNull() & lng.isNotNull() & first["types"].isNotNull() & comps.isNotNull()
    status = (
        F.when(resp.isNull(), F.lit("no_response"))
        .when(n.isNull(), F.lit("incomplete_result"))
        .when(n == 0, F.lit("no_result"))
        .when(passes_on & first["formatted_address"].isNotNull(), F.lit("ok"))
        .otherwise(F.lit("incomplete_result"))
    )
    ok = status == "ok"
    county = admin_area(comps, COUNTY_TAG)
    state = admin_area(comps, STATE_TAG)
    return calls.select(
        "address",
        "response_id",
        "fetched_at",
        resp.isNotNull().alias("has_reply"),
        status.alias("status"),
        F.when(ok, first["formatted_address"]).alias("formatted_address"),
        F.when(ok, lat).alias("lat"),
        F.when(ok, lng).alias("lng"),
        F.when(ok, first["types"]).alias("types"),
        F.when(ok, county).alias("county"),
        F.when(ok, state).alias("state"),
        n.alias("n_candidates"),
        F.when(passes_on, county).alias("carry_county"),
        F.when(passes_on, state).alias("carry_state"),
        F.when(ok, admin_area(comps, STATE_TAG, "short_name")).alias("state_code"),
    )


def resolve_replies(geo_responses: DataFrame) -> DataFrame:
    """One resolved record per distinct address, with carry columns and ``fetched_at``.

    The chosen call has a reply, then the latest ``fetched_at``, then the larger
    ``response_id``; an address whose calls all failed resolves to
    'no_response' with NULL ``response_id``. Replies are parsed before the
    shuffle, so only the short resolved fields move, and partial aggregation
    folds an address's many calls inside each map task.
    """
    parsed = reply_outcome(geo_responses)
    fields = REPLY_FIELDS
    rank = F.struct("has_reply", "fetched_at", "response_id", *fields)
    best = parsed.groupBy("address").agg(F.max(rank).alias("best"))
    has_reply = F.col("best.has_reply")
    def value(f: str):
        col = F.col(f"best.{f}")
        return (F.when(has_reply, col).cast("int") if f == "n_candidates" else col).alias(f)

    return best.select(
        "address",
        F.when(has_reply, F.col("best.response_id")).alias("response_id"),
        F.when(has_reply, F.col("best.fetched_at")).alias("fetched_at"),
        *[value(f) for f in fields],
    )


def resolved_addresses(geo_responses: DataFrame) -> DataFrame:
    """The address lookup table: ``address, response_id, status, ... , n_candidates``."""
    return resolve_replies(geo_responses).select(*RESOLVED_COLUMNS)


def lookup_flag():
    """True for a row that is looked up: not malformed and a non-empty address.

    An all-blank address counts as non-empty and is looked up as written.
    """
    return F.coalesce(F.coalesce(~F.col("malformed"), F.lit(True)) & (F.col("address") != ""), F.lit(False))


def route_addresses(parsed: DataFrame):
    """Split parsed rows into those that are looked up and the rest: ``(valid, invalid)``."""
    return parsed.filter(lookup_flag()), parsed.filter(~lookup_flag())


def resolve_rows(parsed: DataFrame, resolved: DataFrame) -> DataFrame:
    """Attach the resolved reply to every parsed row and give it a reason.

    ``parsed`` has key columns, ``url, name, address`` and ``malformed``. One
    left join on ``(lookup, key)``: a row that is looked up joins on its exact
    address; any other row (malformed, or empty address) carries a key that can
    never match, a hash of the row, so the many empty addresses spread evenly
    instead of forming one hot join key. The output keeps the input columns
    and adds the resolved fields, ``status`` and ``reason`` (NULL for a place).
    """
    lookup = lookup_flag()
    spread = F.xxhash64(*[F.col(c) for c in parsed.columns]).cast("string")
    keyed = parsed.withColumn("_lookup", lookup).withColumn(
        "_key", F.when(F.col("_lookup"), F.col("address")).otherwise(spread)
    )
    value_cols = [
        "status",
        "formatted_address",
        "lat",
        "lng",
        "types",
        "county",
        "state",
        "carry_county",
        "carry_state",
        "state_code",
    ]
    lookup_side = resolved.select(F.col("address").alias("_rkey"), *value_cols)
    rows = lookup_join(keyed, lookup_side, ["_key"], ["_rkey"], "left", F.col("_lookup")).drop(
        "_lookup", "_key", "_rkey"
    )
    reason = (
        F.when(F.col("malformed"), F.lit("malformed_row"))
        .when(F.col("address") == "", F.lit("invalid_address"))
        .when(F.col("status").isNull() | (F.col("status") == "no_response"), F.lit("no_response"))
        .when(F.col("status") != "ok", F.col("status"))
    )
    return rows.withColumn("reason", reason)


def places(rows: DataFrame, key) -> DataFrame:
    """Rows that became places: key, name, geocoder fields and URL, in that order."""
    return rows.filter(F.col("reason").isNull()).select(*key, *PLACE_COLUMNS)


def rejects(rows: DataFrame, key) -> DataFrame:
    """Rows that did not: key, the address (NULL when malformed) and the reason."""
    return rows.filter(F.col("reason").isNotNull()).select(*key, "address", "reason")


def carry_admin_areas(rows: DataFrame, bucket_rows: int = 1 << 16) -> DataFrame:
    """Carry mode: a row lacking county or state takes the latest earlier one of its file.

    Within each ``source`` in ``line_no`` order, rows whose first candidate has
    coordinates, types and components update a running county and state. A row
    with status 'ok' takes the running values after its own update and becomes
    a place only if both are set; otherwise its reason is 'no_admin_area'.
    Nothing carries across sources. The running values come from a bucketed
    prefix scan, so a very large file is not one task.
    """
    passes = F.col("reason").isNull() | F.col("reason").isin("incomplete_result")
    staged = rows.withColumn("upd_county", F.when(passes, F.col("carry_county"))).withColumn(
        "upd_state", F.when(passes, F.col("carry_state"))
    )
    carried = carry_forward(staged, "source", "line_no", ["upd_county", "upd_state"], bucket_rows)
    ok = F.col("reason").isNull()
    out = carried.withColumn("county", F.when(ok, F.col("upd_county"))).withColumn(
        "state", F.when(ok, F.col("upd_state"))
    )
    lacking = ok & (F.col("county").isNull() | F.col("state").isNull())
    return out.withColumn("reason", F.when(lacking, F.lit("no_admin_area")).otherwise(F.col("reason"))).drop(
        "upd_county", "upd_state"
    )


def run_report(rows: DataFrame) -> DataFrame:
    """Per source: input rows, places and rejects by reason, in one aggregation."""
    counts = [F.count_if(F.col("reason") == r).alias(r) for r in REASONS]
    return rows.groupBy("source", "region").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col("reason").isNull()).alias("places"),
        *counts,
    )


def region_state_check(rows: DataFrame) -> DataFrame:
    """Per listed region: places, places whose reply names a state code, and mismatches.

    A mismatch is a place whose geocoded state's short code differs from the
    region it was listed under (an address in another state, or a wrong reply).
    ``mismatch_share`` is mismatches over places with a state code (NULL when
    there are none). One aggregation over the resolved rows.
    """
    place = F.col("reason").isNull()
    coded = place & F.col("state_code").isNotNull()
    out = rows.groupBy("region").agg(
        F.count_if(place).alias("places"),
        F.count_if(coded).alias("with_state_code"),
        F.count_if(coded & (F.col("state_code") != F.col("region"))).alias("mismatched"),
    )
    return out.withColumn(
        "mismatch_share",
        F.when(F.col("with_state_code") > 0, F.col("mismatched") / F.col("with_state_code")),
    )


def needs_call(parsed: DataFrame, geo_responses: DataFrame) -> DataFrame:
    """Parsed rows flagged with ``needs_call``: a lookup address with no stored reply.

    Only whether an address has any non-NULL reply matters here, so the reply
    log is reduced to its answered addresses without parsing any JSON.
    """
    answered = geo_responses.filter(F.col("response").isNotNull()).select(F.col("address").alias("_answered")).distinct()
    lookup = parsed.filter(~F.col("malformed") & (F.col("address") != ""))
    flagged = lookup_join(lookup, answered, ["address"], ["_answered"])
    return flagged.withColumn("needs_call", F.col("_answered").isNull()).drop("_answered")


def geocode_worklist(parsed: DataFrame, geo_responses: DataFrame) -> DataFrame:
    """Distinct addresses still needing a geocoder call: ``address, n_rows, regions``.

    Rows are first folded to ``(address, region)`` counts, which collapses a hot
    address inside each map task, before the join with answered addresses.
    """
    lookup = parsed.filter(~F.col("malformed") & (F.col("address") != ""))
    per_region = lookup.groupBy("address", "region").agg(F.count(F.lit(1)).alias("n"))
    answered = geo_responses.filter(F.col("response").isNotNull()).select("address").distinct()
    missing = per_region.join(answered, "address", "left_anti")
    return missing.groupBy("address").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("regions")
    )


def call_estimate(parsed: DataFrame, geo_responses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct worklist addresses per region: ``region, calls_estimate``.

    A HyperLogLog++ sketch per region (relative standard deviation ``rsd``) has
    a fixed size, so the estimate needs no shuffle of distinct address pairs.
    Every region with an input row is reported, with 0 when nothing is missing.
    """
    flagged = needs_call(parsed.select("address", "region", "malformed").distinct(), geo_responses)
    regions = parsed.select("region").distinct()
    est = flagged.groupBy("region").agg(
        F.approx_count_distinct(F.when(F.col("needs_call"), F.col("address")), rsd).alias("n")
    )
    out = regions.join(est, "region", "left")
    return out.select("region", F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("calls_estimate"))
