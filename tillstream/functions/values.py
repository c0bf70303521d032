"""Convert JSON values to IDs and amounts, and validate them for use in statistics."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.json_text import extract_raw_json, member

# Placeholders that curation stores for a missing ID and a JSON null ID, respectively.
MISSING_ID = "Unknown"
NULL_ID = "None"

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_DIGITS = r"(?:\d++(?:_\d++)*+)"
_DECIMAL = rf"(?:{_DIGITS}(?:\.{_DIGITS}?)?|\.{_DIGITS})(?:e[+-]?{_DIGITS})?"
_AMOUNT_PATTERN = rf"(?i)\A[+-]?(?:{_DECIMAL}|inf|infinity|nan)\z"


def trim_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def extract_field(path: str, fallback: str | None = None) -> Column:
    """Return a ``(value, path)`` struct for a ``document`` path, or for ``fallback`` if missing."""
    value = member(path)
    field = F.struct(value.alias("value"), F.lit(path).alias("path"))
    return (
        F.when(F.isnotnull(value), field).otherwise(extract_field(fallback))
        if fallback
        else field
    )


@cache
def display_text(field: str, source: str, *, keep_spelling: bool = False) -> Column:
    """Format an :func:`extract_field` column as a string, given the raw JSON column ``source``.

    Strings are unchanged, ``null`` becomes "None", booleans become "True" or "False", other values
    become compact JSON, and a missing value becomes "Unknown". Unless ``keep_spelling`` is set,
    numbers with a fraction or an exponent are normalized, so ``1.50`` and ``15e-1`` produce the
    same ID.
    """
    value = F.col(f"{field}.value")
    variant_type = F.schema_of_variant(value)
    text = value.cast("string")
    compact_json = extract_raw_json(source, f"{field}.path")
    if not keep_spelling:
        normalized = F.coalesce(_format_double(value.try_cast("double")), F.lit(""))
        compact_json = F.regexp_replace(
            compact_json, F.lit(r"\A-?\d+[.eE].*"), normalized
        )
        # Only integer literals parse as BIGINT, so they can skip the second parse.
        compact_json = F.when(variant_type == "BIGINT", text).otherwise(compact_json)
    return (
        F.when(value.isNull(), MISSING_ID)
        .when(variant_type == "STRING", text)
        .when(variant_type == "VOID", NULL_ID)
        .when(variant_type == "BOOLEAN", F.initcap(text))
        .otherwise(compact_json)
    )


def _format_double(number: Column) -> Column:
    """Format a finite double as Python does: ``1.5``, ``1000.0``, ``1e+20`` or ``2.5e-05``."""
    fixed_point = number.try_cast("decimal(38,20)").cast("string")
    digits, exponent = (
        F.substring_index(number.cast("string"), "E", index) for index in (1, -1)
    )
    mantissa = F.regexp_replace(digits, r"\.0\z", "")
    return (
        F.when(number == 0, number.cast("string"))
        .when(
            F.abs(number).between(1e-4, 1e16 - 2),
            F.regexp_replace(fixed_point, r"(\.\d+?)0+\z", "$1"),
        )
        .otherwise(F.format_string("%se%+03d", mantissa, exponent.try_cast("int")))
    )


@cache
def json_text(field: str, source: str) -> Column:
    """Serialize an :func:`extract_field` column back to JSON, preserving its value and type."""
    value = F.col(f"{field}.value")
    is_lossless = F.schema_of_variant(value).isin("STRING", "BOOLEAN", "VOID")
    return F.when(is_lossless, F.to_json(value)).when(
        ~is_lossless, extract_raw_json(source, f"{field}.path")
    )


def to_amount(value: Column) -> Column:
    """Cast a VARIANT number, boolean or numeric string to double; return NULL for anything else.

    Strings are validated first because the cast alone would accept ``14d`` and ``0x1p4``.
    """
    text = trim_white_space(value.cast("string"))
    parsed_amount = F.regexp_replace(text, r"(?i)_|[+-](?=nan)", "").try_cast("double")
    return F.when(
        F.schema_of_variant(value) != "STRING", F.try_variant_get(value, "$", "double")
    ).when(text.rlike(_AMOUNT_PATTERN), parsed_amount)


def is_finite(number: Column | str) -> Column:
    """Check that a number is not NaN or infinite; NULL for NULL. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def finite_or_zero(col_name: str) -> Column:
    """Return the column's value if it is finite, otherwise 0."""
    return F.when(is_finite(col_name), F.col(col_name)).otherwise(0.0)


def finite_sum(col_name: str) -> Column:
    """Sum the finite values in a group, returning 0 if there are none."""
    return F.sum(finite_or_zero(col_name))


def is_known_id(col_name: str) -> Column:
    """Check that an ID is not a placeholder, which would group unrelated entities together."""
    return ~F.col(col_name).isin(MISSING_ID, NULL_ID)


def coalesce_unknown(col_name: str) -> Column:
    """Replace NULL with "Unknown" in a string column."""
    return F.coalesce(col_name, F.lit(MISSING_ID))


def is_non_empty(col_name: str) -> Column:
    """Check whether a string is non-empty. Returns NULL for NULL input."""
    return F.col(col_name) != ""
