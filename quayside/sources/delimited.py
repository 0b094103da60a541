"""Headered CSV text parsed with built-in Spark expressions.

A CSV file held as one string (a whole-file read, or a table column of file
bodies) is split into records and fields entirely inside the JVM:

* quoted fields may hold commas, doubled quotes and line breaks;
* records end at LF or CRLF; blank lines are skipped;
* a leading byte-order mark is not part of the first column name;
* a quote that does not enclose a whole field is text, so ``5" pipe`` is a value
  and a quote that is never closed reaches no further than its own field.

One regular expression finds the records (anchored with ``\\G``, so it never starts inside
a quoted field) and a second one the fields of a record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"

# A quoted field, or text without comma or line break
# (a carriage return not followed by a line feed is kept as text).
_FIELD = r'(?:"(?:[^"]++|"")*+"(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)'
_RECORD = rf"\G({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_FIELD_AT_SEPARATOR = rf"(?<=^|,)({_FIELD})"

# The six columns of a transaction file, in their usual order.
TXN_COLUMNS = ["txn_id", "account_no", "txn_date", "amount", "currency", "narrative"]


def strip_bom(body: Column) -> Column:
    return F.regexp_replace(body, "^" + BOM, "")


def has_bom(body: Column) -> Column:
    return body.startswith(BOM)


def split_records(body: Column) -> Column:
    """All records of a file body, blank ones included, header first."""
    return F.regexp_extract_all(strip_bom(body), F.lit(_RECORD), 1)


def data_records(records: Column) -> Column:
    """Non-blank records after the header line."""
    return F.filter(F.slice(records, 2, F.greatest(F.size(records) - 1, F.lit(1))), lambda r: r != "")


def record_fields(record: Column) -> Column:
    """Field values of one record: unquoted, doubled quotes undoubled, empty as NULL."""
    raw = F.regexp_extract_all(record, F.lit(_FIELD_AT_SEPARATOR), 1)
    return F.transform(raw, _unquote)


def _unquote_keep_empty(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - F.lit(2))
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _unquote(field: Column) -> Column:
    return F.nullif(_unquote_keep_empty(field), F.lit(""))


def header_names(header: Column) -> Column:
    """Column names from the header record; a repeated name becomes name + 0-based position.

    If names are still equal then, as in ``a,a,a0``, each gets its position and a colon in front (``0:a``).
    """
    names = F.transform(F.regexp_extract_all(header, F.lit(_FIELD_AT_SEPARATOR), 1), _unquote_keep_empty)
    renamed = F.transform(
        names,
        lambda n, i: F.when(F.size(F.filter(names, lambda x: x == n)) > 1,
                            F.concat(n, i.cast("string"))).otherwise(n))
    placed = F.transform(names, lambda n, i: F.concat(i.cast("string"), F.lit(":"), n))
    return F.when(F.size(F.array_distinct(renamed)) == F.size(renamed), renamed).otherwise(placed)


def values_for(names: Column, fields: Column, n_columns: Column) -> Column:
    """One value per header name: missing fields NULL, extra fields dropped."""
    return F.transform(F.sequence(F.lit(0), n_columns - 1), lambda i: F.get(fields, i))


def value_by_name(names: Column, fields: Column, name: str) -> Column:
    """The field under header ``name`` (NULL when the header lacks it or the record is short)."""
    position = F.array_position(names, F.lit(name)).cast("int")
    return F.when(position > 0, F.get(fields, position - 1))
