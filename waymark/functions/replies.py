"""Geocoder replies: the JSON shape that is read and the admin-area rule."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Component tags of a county and a state in a geocoder reply.
COUNTY_TAG = "administrative_area_level_2"
STATE_TAG = "administrative_area_level_1"

_COMPONENT = T.StructType(
    [
        T.StructField("long_name", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("types", T.ArrayType(T.StringType())),
    ]
)

_LOCATION = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType())])

# Only the fields the geocode step reads. A narrow schema keeps parsing cheap:
# keys such as place_id are skipped by the JSON parser.
REPLY_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("formatted_address", T.StringType()),
            T.StructField("types", T.ArrayType(T.StringType())),
            T.StructField("geometry", T.StructType([T.StructField("location", _LOCATION)])),
            T.StructField("address_components", T.ArrayType(_COMPONENT)),
        ]
    )
)


def admin_area(components: Column, tag: str, name: str = "long_name") -> Column:
    """``long_name`` (or ``name``) of the last component having a type that contains ``tag``.

    The test is a substring test, and a later match replaces an earlier one.
    NULL when no component matches.
    """
    tagged = F.filter(components, lambda c: F.exists(c["types"], lambda t: t.contains(tag)))
    return F.try_element_at(tagged, F.lit(-1))[name]


def normalised_address(col: Column) -> Column:
    """Spelling-insensitive key of an address: upper case, letters and digits only.

    Runs of anything else (spaces, commas, periods, tabs) become one space, and
    the ends are trimmed.
    """
    return F.trim(F.regexp_replace(F.upper(col), r"[^\p{L}\p{N}]+", " "))
