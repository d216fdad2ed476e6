"""Column expressions for reading JSON text leniently, field by field.

All of them stay inside Spark's JVM (variant parsing, regular expressions), so they run in
whole-stage generated code and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
# A JSON object always starts with '{' after optional JSON white space.
_OBJECT_START = r"^[ \t\r\n]*\{"
# Integer text: optional minus sign, then digits only.
_INTEGER_TEXT = r"^-?[0-9]+\z"
# Variant types whose value is a number; other types (text, booleans, objects) are not.
_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _marked(text: Column) -> Column:
    """``text`` and its digest parsed as one array; other text behind a value would be skipped."""
    return F.when(text.rlike(_OBJECT_START), F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), F.md5(text.cast("binary")), F.lit('"]'))))


def _unmarked(parsed: Column, text: Column) -> Column:
    """The value before the digest, if nothing else stands between the two."""
    whole = F.try_variant_get(parsed, "$[1]", "string") == F.md5(text.cast("binary"))
    return F.when(whole, F.variant_get(parsed, "$[0]", "variant"))


def parse_object(text: Column) -> Column:
    """Parse ``text`` into a variant when all of it is one JSON object, else null (never fails)."""
    return _unmarked(_marked(text), text)


def is_object(text: Column) -> Column:
    """True when ``text`` is valid JSON whose top level is an object."""
    return F.coalesce(parse_object(text).isNotNull(), F.lit(False))


def field(v: Column, name: str) -> Column:
    """The raw variant of top-level field ``name`` (null when the field is missing)."""
    return F.variant_get(v, _path(name), "variant")


def field_type(v: Column, name: str) -> Column:
    """Variant type name of field ``name``: 'STRING', 'BIGINT', 'VOID' for JSON null, ..."""
    return F.schema_of_variant(field(v, name))


def has_field(v: Column, name: str) -> Column:
    """True when the object holds field ``name``, JSON null included."""
    return field(v, name).isNotNull()


def text_field(v: Column, name: str) -> Column:
    """Field ``name`` as text: strings exactly as given, other values as their JSON text."""
    return F.try_variant_get(v, _path(name), "string")


def string_field(v: Column, name: str) -> Column:
    """Field ``name`` only when it is a JSON string, else null."""
    return F.when(field_type(v, name) == "STRING", text_field(v, name))


def bigint_field(v: Column, name: str) -> Column:
    """Field ``name`` as a 64-bit integer under the lenient rules.

    A JSON integer is kept, a decimal number loses its fraction toward zero, a string
    holding an integer is converted; anything else (other text, booleans, objects, JSON
    null, a missing field, a number beyond 64 bits) is null.
    """
    kind = field_type(v, name)
    number = F.try_variant_get(v, _path(name), "bigint")
    raw_text = F.try_variant_get(v, _path(name), "string")
    return (F.when(kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL"), number)
             .when((kind == "STRING") & raw_text.rlike(_INTEGER_TEXT),
                   raw_text.try_cast(T.LongType())))


def typed_field(v: Column, name: str, dtype: T.DataType) -> Column:
    """Field ``name`` converted to ``dtype`` by value, null when it does not convert."""
    if isinstance(dtype, T.LongType):
        return bigint_field(v, name)
    if isinstance(dtype, T.StringType):
        return text_field(v, name)
    if isinstance(dtype, T.TimestampNTZType):
        return wallclock(string_field(v, name), "iso")
    return F.try_variant_get(v, _path(name), dtype.simpleString())


# Exact timestamp text layouts the ingest options accept: 'SQL' is
# 'yyyy-MM-dd HH:mm:ss' and 'ISO-8601' is 'yyyy-MM-ddTHH:mm:ssZ' with Z meaning UTC.
TIMESTAMP_PATTERNS = {
    "sql": r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])\z",
    "iso": r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-5][0-9])Z\z",
}


def wallclock(text: Column, layout: str) -> Column:
    """Read ``text`` as a wall-clock TIMESTAMP_NTZ when the whole text matches ``layout``.

    Null when the text does not match exactly or names an impossible date or time; the
    result never depends on the session time zone.
    """
    pattern = TIMESTAMP_PATTERNS[layout]
    parts = [F.regexp_extract(text, pattern, i).try_cast("int") for i in range(1, 7)]
    return F.when(text.rlike(pattern), F.try_make_timestamp_ntz(*parts))


def _path(name: str) -> str:
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def with_parsed_object(df: DataFrame, text: Column, alias: str = "_obj") -> DataFrame:
    """Add ``alias``: ``text`` parsed as a JSON object (null when it is not one).

    A filter on a projected column is pushed below the projection and would parse each
    payload twice; passing the parsed value through a one-element ``explode`` keeps it to
    one parse per row, still inside generated code, and later filters stay above it. Of a key
    that an object repeats, the last value counts.
    """
    spark = df.sparkSession
    before = spark.conf.get(REPEATED_KEYS)
    spark.conf.set(REPEATED_KEYS, "true")  # the parser reads this when the plan is made
    try:
        parsed = df.select("*", F.explode(F.array(_marked(text))).alias("_marked"))
        return parsed.withColumn(alias, _unmarked(F.col("_marked"), text)).drop("_marked")
    finally:
        spark.conf.set(REPEATED_KEYS, before)
