"""Parsing of JSON log records.

A log record is one JSON object per row. The report jobs read four of its
fields (``clientip``, ``request``, ``agent``, ``referrer``); ``count_by_key``
can read any other top-level field. Parsing is a single ``from_json`` per row
with a fixed schema, so it runs inside whole-stage codegen and reads only the
named fields.

Rules:

* A payload that is null, empty, blank, not valid JSON, or valid JSON that is
  not an object is *malformed*; all its fields are null.
* Otherwise a field is its decoded string, or the compact JSON text of a
  number, boolean, object or array (``42``, ``true``), or null when the field
  is absent or JSON null. Names match case-sensitively.
* Parsing is strict: single-quoted strings, non-numeric numbers (``NaN``) and
  text after the closing brace make the record malformed.

The JSON reader stops after the first value of a text. So a payload is read as the
first element of an array that has one more; anything else in the payload changes the
number of elements or breaks the array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

LOG_FIELDS: tuple[str, ...] = ("clientip", "request", "agent", "referrer")

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}


def record_schema(fields: Sequence[str] = LOG_FIELDS) -> StructType:
    """Schema that reads the given top-level fields as text."""
    return StructType([StructField(f, StringType(), True) for f in fields])


def parse_record(payload: Column, fields: Sequence[str] = LOG_FIELDS) -> Column:
    """The payload as the first of two records; see :func:`is_malformed`."""
    return F.from_json(_in_array(payload), ArrayType(record_schema(fields)), _JSON_OPTIONS)


def _in_array(payload: Column) -> Column:
    return F.concat(F.lit("["), payload, F.lit(",{}]"))


def _closes_nothing(payload: Column) -> Column:
    """False when the payload itself ends the array it is read in.

    Only texts with a bracket after a brace or bracket can; they are read again as a field.
    """
    field = F.concat(F.lit('{"r":'), payload, F.lit(',"end":1}'))
    return ~F.regexp_like(payload, F.lit(r"[}\]\"0-9el]\s*\]")) | F.coalesce(
        F.get_json_object(field, "$.end") == "1", F.lit(False))


def is_malformed(payload: Column, records: Column) -> Column:
    """True when the payload is not one well-formed JSON object.

    ``records`` is the result of :func:`parse_record` on ``payload``.
    """
    whole = (F.size(records) == 2) & records[0].isNotNull() & records[1].isNotNull()
    return ~F.coalesce(whole & _closes_nothing(payload), F.lit(False))


def exact_text(payload: Column, field: str, value: Column) -> Column:
    """``value`` with all digits of its numbers.

    The record reader writes long numbers as rounded ones, with an exponent or with
    up to 17 digits; such values are taken from the payload's variant form.
    """
    whole = F.try_variant_get(F.try_parse_json(payload), f"$['{field}']", "string")
    return F.when(value.rlike(r"[0-9]E-?[0-9]|[0-9.]{16}"), F.coalesce(whole, value)).otherwise(value)


def parse_log_fields(
    df: DataFrame,
    payload_col: str = "payload",
    fields: Sequence[str] = LOG_FIELDS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Project the given fields out of each JSON payload and add ``malformed``.

    ``keep`` lists the input columns to carry along (all but the payload by
    default). The payload is parsed once: the struct is built in one
    projection and unpacked in the next.
    """
    if keep is None:
        keep = [c for c in df.columns if c != payload_col]
    # Parse in one projection and read the struct in the next; the optimizer
    # does not merge the two while the struct is used more than once, so
    # each payload is parsed once.
    staged = df.select(
        *[F.col(c) for c in keep],
        F.col(payload_col).alias("_payload"),
        parse_record(F.col(payload_col), fields).alias("_rec"),
    )
    rec = F.col("_rec")
    flagged = staged.select(
        *[F.col(c) for c in keep],
        "_payload",
        rec[0].alias("_rec"),
        is_malformed(F.col("_payload"), rec).alias("malformed"),
    )
    return flagged.select(
        *[F.col(c) for c in keep],
        *[F.when(~F.col("malformed"), exact_text(F.col("_payload"), f, rec[f])).alias(f) for f in fields],
        F.col("malformed"),
    )


def field_status(value: Column, malformed: Column) -> Column:
    """``malformed``, ``missing`` (absent or JSON null) or ``ok`` for one field."""
    return (
        F.when(malformed, F.lit("malformed"))
        .when(value.isNull(), F.lit("missing"))
        .otherwise(F.lit("ok"))
    )


def quarantine_reason(payload: Column) -> Column:
    """Why a payload that is not a JSON object was rejected.

    ``null`` for a null payload, ``blank`` for an empty or whitespace-only
    one, ``not_object`` for valid JSON that is not an object (``null``, an
    array, a number), else ``invalid_json``. Only meaningful for malformed
    payloads; the second parse runs only on those rows.
    """
    blank = F.regexp_like(payload, F.lit(r"\A[ \t\n\r]*\z"))
    values = F.from_json(_in_array(payload), ArrayType(StringType()), _JSON_OPTIONS)
    return (
        F.when(payload.isNull(), F.lit("null"))
        .when(blank, F.lit("blank"))
        .when((F.size(values) == 2) & _closes_nothing(payload), F.lit("not_object"))
        .otherwise(F.lit("invalid_json"))
    )
