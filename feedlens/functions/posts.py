"""Column expressions that decode and validate post messages.

A record's value is UTF-8 JSON text of one post object. Decoding goes through
Spark's variant type: the text is parsed once per record, then every field is
read with a check of its JSON type, so that a field of the wrong type becomes
null while the others survive (a declared ``from_json`` schema would silently
turn a JSON number into the text of a string field, or a string into a long).
Everything here is a built-in expression and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with a mandatory zone: Z or +HH:MM / -HH:MM.
ISO_INSTANT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"
)

# Follows the text of a record when it is parsed.
END_OF_RECORD = "end-of-record"

# JSON types (as the variant schema names them) accepted per field.
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def value_text(value: Column) -> Column:
    """The record value as text; bytes are kept as they are."""
    return value.cast("string")


def is_utf8(value: Column) -> Column:
    return F.is_valid_utf8(value_text(value))


def post_variant(value: Column) -> Column:
    """The parsed JSON object of a record, or null.

    Null when the value is null, not UTF-8, not exactly one complete JSON object
    (truncated, a byte-order mark, text or a second object after it) or repeats a
    key. White space around the object is allowed.

    The parser ignores what follows the first value, so the text is parsed as the
    first element of an array whose second one marks the end of the record.
    """
    text = value_text(value)
    is_object = F.is_valid_utf8(text) & F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
    record = F.when(is_object, F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{END_OF_RECORD}"]'))))
    # Bound to a name by transform(), the record is parsed once for both reads.
    return F.transform(F.array(record), lambda parsed: F.when(
        F.try_variant_get(parsed, "$[1]", "string") == END_OF_RECORD,
        F.variant_get(parsed, "$[0]", "variant")))[0]


def field_type(v: Column, name: str) -> Column:
    """JSON type of field ``name``: ``STRING``, ``BIGINT``, ``VOID`` (JSON null)...

    Null when the field is absent.
    """
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def string_field(v: Column, name: str) -> Column:
    return F.when(field_type(v, name) == "STRING",
                  F.variant_get(v, f"$.{name}", "string"))


def integer_field(v: Column, name: str) -> Column:
    return F.when(field_type(v, name).isin(*INTEGER_TYPES),
                  F.variant_get(v, f"$.{name}", "bigint"))


def is_number_type(t: Column) -> Column:
    return (t.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT")
            | t.startswith("DECIMAL"))


def user_field(v: Column) -> Column:
    """Account id: a JSON number or string, as text (1091 and "1091" agree)."""
    t = field_type(v, "user_id")
    return F.when((t == "STRING") | is_number_type(t),
                  F.variant_get(v, "$.user_id", "string"))


def string_array_field(v: Column, name: str) -> Column:
    """An array whose elements are all strings (or null); else null."""
    t = field_type(v, name)
    return F.when((t == "ARRAY<STRING>") | (t == "ARRAY<VOID>"),
                  F.variant_get(v, f"$.{name}", "array<string>"))


def event_instant(ts_text: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.fraction](Z|+HH:MM|-HH:MM)`` as an instant.

    The fraction is kept to microseconds; other text, a missing zone or an
    impossible date gives null.
    """
    return F.when(ts_text.rlike(ISO_INSTANT_PATTERN),
                  ts_text.try_cast("timestamp"))


def post_fields(v: Column) -> list[Column]:
    """The six post fields plus ``ts_text`` and ``event_ts`` of a parsed post.

    ``v`` is the column produced by :func:`post_variant`; projecting it first
    and the fields from it second parses each record once.
    """
    ts_text = string_field(v, "timestamp")
    return [
        user_field(v).alias("user_id"),
        string_field(v, "content").alias("content"),
        ts_text.alias("ts_text"),
        event_instant(ts_text).alias("event_ts"),
        integer_field(v, "favourites").alias("favourites"),
        integer_field(v, "reblogs").alias("reblogs"),
        string_array_field(v, "hashtags").alias("hashtags"),
    ]


def _is(c: Column, value: str) -> Column:
    """``c = value`` with null read as false."""
    return F.coalesce(c == value, F.lit(False))


# Validation reasons, in the order they are checked; the first failure wins.
REASONS = ("null_value", "not_utf8", "not_json", "missing_content",
           "bad_timestamp", "bad_user", "bad_count")


def validation_reason(value: Column, v: Column) -> Column:
    """Why a record fails validation, or ``ok``.

    ``value`` is the raw record value and ``v`` its :func:`post_variant`.
    Extra keys and a null or missing hashtags list are not failures.
    """
    user_t = field_type(v, "user_id")
    ts_text = string_field(v, "timestamp")
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~is_utf8(value), F.lit("not_utf8"))
        .when(v.isNull(), F.lit("not_json"))
        .when(~_is(field_type(v, "content"), "STRING"), F.lit("missing_content"))
        .when(event_instant(ts_text).isNull(), F.lit("bad_timestamp"))
        .when(~F.coalesce((user_t == "STRING") | is_number_type(user_t),
                          F.lit(False)), F.lit("bad_user"))
        .when(integer_field(v, "favourites").isNull()
              | integer_field(v, "reblogs").isNull(), F.lit("bad_count"))
        .otherwise(F.lit("ok"))
    )
