"""Strict JSON parsing with Spark's VARIANT type, and serialization of scalar JSON values.

A VARIANT distinguishes a missing key (SQL NULL) from a key set to JSON ``null``, and a string from
a number. The curation rules depend on both distinctions.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.evaluation import with_columns_no_pushdown

# The closing quote is optional so that truncated input is not rescanned from each quote inside it.
_STRING = r'"(?:[^"\\]++|\\.)*+"?'
# Spark's parser accepts these along with NaN, Infinity and -Infinity; producers never intend them.
_NONSTANDARD_INFINITY = r"[+-]INF|\+Infinity"
_UP_TO_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"\-0-9NI]++)*+)([-0-9NI][\w.+-]*+)'
# A Unicode noncharacter, which the standard reserves for internal use.
_NUMBER_SENTINEL = "\ufdd0"


def with_parsed_json(
    df: DataFrame, source: str, *, standard: bool = False
) -> DataFrame:
    """Parse the ``source`` column into ``document``, or NULL unless it is exactly one JSON value.

    Unquoted ``NaN``, ``Infinity`` and ``-Infinity`` parse as numbers unless ``standard`` is set.
    Spark ignores content after the first value, so the input is wrapped in an array that ends with
    its checksum. The checksum is the second element only if there is no trailing content.
    Access the result with :func:`member` and :func:`is_object`.
    """
    parsed, validated = _parsing_steps(source, standard)
    return with_columns_no_pushdown(
        df.withColumn("document", parsed), document=validated
    )


@cache
def _parsing_steps(source: str, standard: bool) -> tuple[Column, Column]:
    text = F.col(source)
    checksum = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]"))
    parsed = F.try_parse_json(wrapped)
    if not standard:
        # Only from_json supports non-finite numbers. It is slower, so use it as a fallback.
        lenient = F.from_json(wrapped, "variant", {"allowSingleQuotes": "false"})
        has_nonstandard_inf = F.regexp_replace(text, _STRING, "").rlike(
            _NONSTANDARD_INFINITY
        )
        parsed = F.coalesce(parsed, F.when(~has_nonstandard_inf, lenient))
    checksum_matches = (
        F.to_json(F.try_variant_get("document", "$[1]", "variant")) == checksum
    )
    return parsed, F.when(checksum_matches, F.col("document"))


def member(path: str = "", kind: str = "variant") -> Column:
    """Return the value at a dotted path in ``document`` (default: the root), or NULL if missing."""
    return F.try_variant_get("document", f"$[0].{path}" if path else "$[0]", kind)


def is_object(path: str = "") -> Column:
    """Check whether ``document`` has a JSON object at a dotted path. Never returns NULL."""
    return F.isnotnull(member(path, "struct<>"))


def string_value(value: Column) -> Column:
    """Return the value of a VARIANT if it is a JSON string, otherwise NULL."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_type(value: Column) -> Column:
    """Return the type: ``object``, ``array``, ``string``, ``boolean``, ``null`` or ``number``."""
    variant_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return (
        F.when(
            variant_type.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN"),
            F.lower(variant_type),
        )
        .when(variant_type == "VOID", "null")
        .when(variant_type.isNotNull(), "number")
    )


def extract_raw_json(json_col: str, path_col: str) -> Column:
    """Extract the number, array or object at a dotted path in valid JSON, as compact JSON text.

    A VARIANT normalizes ``1.0`` to ``1`` and sorts keys. To preserve their original format, numbers
    are wrapped in sentinel-prefixed strings while the path is traversed. This reparses the JSON, so
    use it only in a branch that few rows reach.
    """

    def get_last_value(json_object: Column, key: Column) -> Column:
        entries = F.map_entries(F.from_json(json_object, "map<string,string>"))
        matches = F.filter(entries, lambda entry: entry["key"] == key)
        return F.try_element_at(matches, F.lit(-1))["value"]

    escaped = F.regexp_replace(
        json_col, _UP_TO_NEXT_NUMBER, f'$1"{_NUMBER_SENTINEL}$2"'
    )
    extracted = F.aggregate(F.split(path_col, r"\."), escaped, get_last_value)
    return F.regexp_replace(
        extracted, rf'"{_NUMBER_SENTINEL}([^"]*)"|\A{_NUMBER_SENTINEL}', "$1"
    )


def to_json_string(text: Column) -> Column:
    """Serialize a string as JSON. NULL becomes JSON ``null``."""
    return F.coalesce(F.to_json(text.cast("variant")), F.lit("null"))


def to_json_number(number: Column) -> Column:
    """Serialize a double as JSON, quoting NaN and infinities so any consumer can parse them."""
    text = number.cast("string")
    return F.when(F.abs(number) < float("inf"), text).otherwise(to_json_string(text))
