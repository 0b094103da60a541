"""Column expressions for delimited text: splitting, naming and typing fields.

Two line formats are handled, and they deliberately disagree:

* **Plain comma text** (``split_fields``): every comma splits, quotes are
  ordinary characters. This is how the text-ingest job reads P&L lines.
* **CSV records** (``csv_record_*``): commas inside double quotes do not split,
  a doubled quote inside quotes is one quote. This is how the bulk CSV load
  reads the same lines.

All expressions are built-in Spark SQL functions, so they run inside
whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four positional columns of a P&L record, in file order.
PL_COLUMNS = ["jobid", "scenarioid", "migration_pl", "default_pl"]
PL_SCHEMA_DDL = "jobid STRING, scenarioid BIGINT, migration_pl DOUBLE, default_pl DOUBLE"

# Optionally signed integer digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Optionally signed decimal with an optional exponent: 1, 1., 1.5, .5, 1e6, -2.5E-3.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Infinity and not-a-number words accepted by the text-ingest rules, any case.
SPECIAL_FLOAT_TEXT = r"(?i)^[+-]?(inf|infinity|nan)$"

# One CSV field: a quoted field with doubled quotes inside, or unquoted text
# without quotes or commas. Possessive quantifiers keep the regex linear.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
CSV_RECORD_TEXT = rf"^{_CSV_FIELD}(?:,{_CSV_FIELD})*+$"
# A field starting at the line start or right after a separating comma.
CSV_FIELD_AT_SEPARATOR = rf"(?<=^|,)({_CSV_FIELD})"


def split_fields(line: Column) -> Column:
    """Split at every comma; quotes and spaces are ordinary, empty pieces kept.

    A line with k commas gives k+1 fields, a blank line one empty field.
    """
    return F.split(line, ",", -1)


def name_fields(fields: Column, names: list[str] = PL_COLUMNS) -> list[Column]:
    """Name fields by position; missing positions are NULL, extras are dropped."""
    return [F.get(fields, i).alias(name) for i, name in enumerate(names)]


def strip_space(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line-end characters)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def text_to_long(text: Column) -> Column:
    """Lenient integer: surrounding space ignored; empty or bad text is NULL.

    Use ``text_is_long`` to tell a bad value from an empty one.
    """
    core = strip_space(text)
    return F.when(core.rlike(INTEGER_TEXT), _try_cast(core, "bigint"))


def _try_cast(col: Column, type_name: str) -> Column:
    return col.try_cast(type_name)


def text_is_long(text: Column) -> Column:
    """True when the text is empty/blank or an optionally signed in-range integer."""
    core = strip_space(text)
    return text.isNull() | (core == "") | (core.rlike(INTEGER_TEXT) & _try_cast(core, "bigint").isNotNull())


def text_to_double(text: Column) -> Column:
    """Lenient double: decimal or exponent notation, or inf/infinity/nan in any case.

    Surrounding space is ignored and empty is NULL; anything else is NULL too.
    """
    core = strip_space(text)
    lowered = F.lower(core)
    special = (F.when(lowered.rlike(r"^[+-]?nan$"), F.lit(float("nan")))
               .when(lowered.rlike(r"^-(inf|infinity)$"), F.lit(float("-inf")))
               .otherwise(F.lit(float("inf"))))
    return (F.when(core.rlike(DECIMAL_TEXT), _try_cast(core, "double"))
            .when(core.rlike(SPECIAL_FLOAT_TEXT), special))


def text_is_double(text: Column) -> Column:
    """True when the text is empty/blank or converts under ``text_to_double``."""
    core = strip_space(text)
    return (text.isNull() | (core == "") | core.rlike(DECIMAL_TEXT)
            | core.rlike(SPECIAL_FLOAT_TEXT))


def conform_pl_fields(jobid: Column, scenarioid: Column, migration_pl: Column,
                      default_pl: Column) -> list[Column]:
    """Type named P&L string fields under the text-ingest rules.

    Returns the typed columns plus ``error``: the first column, in order
    scenarioid, migration_pl, default_pl, whose value does not convert.
    """
    error = (F.when(~text_is_long(scenarioid), F.lit("scenarioid"))
             .when(~text_is_double(migration_pl), F.lit("migration_pl"))
             .when(~text_is_double(default_pl), F.lit("default_pl")))
    return [
        jobid.alias("jobid"),
        text_to_long(scenarioid).alias("scenarioid"),
        text_to_double(migration_pl).alias("migration_pl"),
        text_to_double(default_pl).alias("default_pl"),
        error.alias("error"),
    ]


# ---------------------------------------------------------------------------
# CSV records (RFC 4180 quoting) on single lines
# ---------------------------------------------------------------------------

def csv_record_is_wellformed(line: Column) -> Column:
    """True when the line is a sequence of comma-separated CSV fields."""
    return line.rlike(CSV_RECORD_TEXT)


def csv_record_fields(line: Column) -> Column:
    """Fields of a well-formed CSV line, still quoted as in the text."""
    return F.regexp_extract_all(line, F.lit(CSV_FIELD_AT_SEPARATOR), 1)


def csv_unquote(field: Column) -> Column:
    """Remove enclosing quotes and undouble inner quotes; empty becomes NULL."""
    inner = F.substr(field, F.lit(2), F.length(field) - F.lit(2))
    value = F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
    return F.nullif(value, F.lit(""))


STRICT_LONG_TEXT = r"^[+-]?[0-9]+$"
# Decimal or exponent notation, or exactly NaN; nothing else (no spaces, no inf).
STRICT_DOUBLE_TEXT = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$"


def strict_long_ok(value: Column) -> Column:
    """NULL or an optionally signed in-range integer with no spaces."""
    return value.isNull() | (value.rlike(STRICT_LONG_TEXT) & _try_cast(value, "bigint").isNotNull())


def strict_double_ok(value: Column) -> Column:
    """NULL or decimal/exponent notation, or exactly NaN."""
    return value.isNull() | value.rlike(STRICT_DOUBLE_TEXT)


def strict_double(value: Column) -> Column:
    return F.when(value == "NaN", F.lit(float("nan"))).otherwise(_try_cast(value, "double"))
