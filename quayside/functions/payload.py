"""Message payload expressions: UTF-8 text, JSON decoding and problem classes.

Payloads are bytes. They are decoded with built-in expressions only:
``make_valid_utf8`` replaces each maximal invalid subsequence with U+FFFD,
and ``try_parse_json`` parses into a VARIANT whose value types can be checked
exactly (a JSON integer is BIGINT, a JSON string is STRING), which a
schema-driven JSON reader would blur by coercing values to the target type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Payload classes, in the order they are tested.
EMPTY, BINARY, UNDECODABLE, DECODED = "empty", "binary", "undecodable", "decoded"

# A decimal number held in a JSON string: optional sign, digits, optional
# fraction and exponent.
DECIMAL_STRING = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

DECODED_FIELDS = ["quote_id", "event", "premium", "currency", "event_time", "channel"]


def utf8_text(data: Column) -> Column:
    """Bytes decoded as UTF-8, invalid sequences replaced by U+FFFD; empty stays empty."""
    return F.call_function("make_valid_utf8", data.cast("string"))


def is_utf8(data: Column) -> Column:
    return F.call_function("is_valid_utf8", data.cast("string"))


def _type_of(value: Column) -> Column:
    return F.call_function("schema_of_variant", value)


def _field(doc: Column, name: str) -> Column:
    return F.call_function("variant_get", doc, F.lit(f"$.{name}"))


def _value(variant: Column, kind: str) -> Column:
    return F.call_function("try_variant_get", variant, F.lit("$"), F.lit(kind))


def _once(value: Column, name: str) -> Column:
    """``value`` as a column that is computed once per row.

    The optimizer copies a plain column into every filter and field that uses it; it leaves an explode alone.
    """
    return F.explode(F.array(value)).alias(name)


def with_decoded(messages: DataFrame) -> DataFrame:
    """Add ``d``, a struct of the quote-event fields in ``data``, NULL when the payload does not decode.

    A payload decodes when it is valid UTF-8 holding one JSON object with an
    integer ``quote_id`` and a string ``event``. ``premium`` is a JSON number
    or a string holding a decimal number, else NULL; ``event_time`` is ISO-8601
    text as a timestamp, NULL if absent or unparsable.
    """
    data, doc = F.col("data"), F.col("_doc")
    parsed = messages.select(
        "*", _once(F.when(is_utf8(data), F.call_function("try_parse_json", data.cast("string"))), "_doc"))
    found = F.when(_type_of(doc).startswith("OBJECT"), F.struct(*[_field(doc, n).alias(n) for n in DECODED_FIELDS]))
    taken = parsed.select(*messages.columns, _once(found, "_found"))

    quote_id, event, premium = (F.col(f"_found.{n}") for n in ("quote_id", "event", "premium"))
    premium_type = _type_of(premium)
    premium_value = (F.when(premium_type.isin("BIGINT", "DOUBLE") | premium_type.startswith("DECIMAL"),
                            _value(premium, "double"))
                     .when((premium_type == "STRING") & _value(premium, "string").rlike(DECIMAL_STRING),
                           _value(premium, "string").try_cast("double")))

    def text_field(name: str) -> Column:
        value = F.col(f"_found.{name}")
        return F.when(_type_of(value) == "STRING", _value(value, "string"))

    decoded = F.when((_type_of(quote_id) == "BIGINT") & (_type_of(event) == "STRING"), F.struct(
        _value(quote_id, "bigint").alias("quote_id"),
        _value(event, "string").alias("event"),
        premium_value.alias("premium"),
        text_field("currency").alias("currency"),
        text_field("event_time").try_cast("timestamp").alias("event_time"),
        text_field("channel").alias("channel")))
    return taken.select(*messages.columns, _once(decoded, "d"))


def payload_class(data: Column, decoded: Column) -> Column:
    """empty, binary (not UTF-8), undecodable (UTF-8, not a quote event) or decoded."""
    return (F.when(F.length(data) == 0, F.lit(EMPTY))
            .when(~is_utf8(data), F.lit(BINARY))
            .when(decoded.isNull(), F.lit(UNDECODABLE))
            .otherwise(F.lit(DECODED)))
