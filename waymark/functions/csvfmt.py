"""The places CSV format: Python ``csv.writer`` defaults, rendered in Spark.

Fields are quoted only when they hold a comma, a double quote, CR or LF, and
inner quotes are doubled. NULL is written as an empty field. Numbers follow
Python's float ``repr`` and type tags are written as a Python list literal.
Building the line as a string keeps the format exact and lets the text writer
do the rest.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NEEDS_QUOTES = r'[,"\r\n]'
_SCI = r"^(-?)(\d)\.(\d+)E(-?\d+)$"


def csv_field(col: Column) -> Column:
    """One CSV field with minimal quoting; NULL becomes ''."""
    text = F.coalesce(col.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(_NEEDS_QUOTES), quoted).otherwise(text)


def csv_line(*cols: Column) -> Column:
    """Comma-joined CSV fields (each already rendered as text or NULL)."""
    return F.concat_ws(",", *[csv_field(c) for c in cols])


def float_text(col: Column) -> Column:
    """A double as Python's ``repr`` writes it.

    Spark prints doubles in Java's style, which switches to exponent notation
    below 1e-3 and from 1e7 on; Python does so below 1e-4 and from 1e16 on, with
    ``e-05`` style exponents. The Java text is rewritten accordingly.
    """
    java = col.cast("string")
    sign = F.regexp_extract(java, _SCI, 1)
    lead = F.regexp_extract(java, _SCI, 2)
    frac = F.regexp_replace(F.regexp_extract(java, _SCI, 3), "0+$", "")
    exp = F.regexp_extract(java, _SCI, 4).cast("int")
    digits = F.concat(lead, frac)
    n_digits = F.length(digits)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    whole = F.concat(sign, digits, F.repeat(F.lit("0"), exp + 1 - n_digits), F.lit(".0"))
    split = F.concat(
        sign,
        F.substr(digits, F.lit(1), exp + 1),
        F.lit("."),
        F.substr(digits, exp + 2, F.lit(1 << 20)),
    )
    mantissa = F.when(frac == "", lead).otherwise(F.concat(lead, F.lit("."), frac))
    exp_text = F.concat(
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")), F.lpad(F.abs(exp).cast("string"), 2, "0")
    )
    scientific = F.concat(sign, mantissa, F.lit("e"), exp_text)
    rewritten = (
        F.when(exp < -4, scientific)
        .when(exp < 0, small)
        .when(exp >= 16, scientific)
        .when(n_digits <= exp + 1, whole)
        .otherwise(split)
    )
    return (
        F.when(col.isNull(), F.lit(None))
        .when(F.isnan(col), F.lit("nan"))
        .when(col == float("inf"), F.lit("inf"))
        .when(col == float("-inf"), F.lit("-inf"))
        .when(java.contains("E"), rewritten)
        .otherwise(java)
    )


def types_literal(types: Column) -> Column:
    """Type tags as a Python list literal, e.g. ``['route', 'political']``."""

    def one(t: Column) -> Column:
        dq = F.concat(F.lit('"'), t, F.lit('"'))
        escaped = F.replace(F.replace(t, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'"))
        sq = F.concat(F.lit("'"), escaped, F.lit("'"))
        return F.when(t.contains("'") & ~t.contains('"') & ~t.contains("\\"), dq).otherwise(sq)

    return F.when(
        types.isNotNull(), F.concat(F.lit("["), F.array_join(F.transform(types, one), ", "), F.lit("]"))
    )


def quoted_list(tags: Column) -> Column:
    """Tags as ``['a', 'b']``, each as it is between single quotes."""
    return F.concat(F.lit("["), F.array_join(F.transform(tags, lambda t: F.concat(F.lit("'"), t, F.lit("'"))), ", "), F.lit("]"))
