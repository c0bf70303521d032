"""Clean, strictly validate and preview stored replies from the model that drafts payments.

Curation is lenient because a landed message cannot be requested again. A reply can be
regenerated, so no defaults are applied here.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.evaluation import with_columns_no_pushdown
from tillstream.functions.json_text import is_object, member, with_parsed_json
from tillstream.functions.values import (
    display_text,
    json_text,
    extract_field,
    to_amount,
    trim_white_space,
)
from tillstream.operators.encode import route_transactions
from tillstream.shapes import DOCUMENT, GRAPH, KEYVALUE, Shape, has_shape, case_by_shape

# Character sets for trimming opening and closing code fences. Any run of them is stripped.
_OPENING_FENCE = "`json"
_CLOSING_FENCE = "`"

# Preview format strings.
_EDGE_PREVIEW = (
    "(:User {id: '%1$s'}) -[:TRANSACTED {amount: %3$s}]-> (:Merchant {id: '%2$s'})"
)
_FLAT_PREVIEW = "%1$s | %2$s | $%3$s"


def clean_replies(replies: DataFrame) -> DataFrame:
    """Add ``clean_text``, trimmed of whitespace and code fences, and its parsed ``document``."""
    trimmed = trim_white_space(F.col("reply_text"))
    without_fences = F.rtrim(
        F.ltrim(trimmed, F.lit(_OPENING_FENCE)), F.lit(_CLOSING_FENCE)
    )
    cleaned = replies.withColumn("clean_text", trim_white_space(without_fences))
    return with_parsed_json(cleaned, "clean_text")


@cache
def _requested_fields(shape: Shape) -> Column:
    """Build a struct of the shape's raw fields and the first ``missing`` required path."""
    paths = {
        "user": shape.user_path,
        "merchant": shape.merchant_path,
        "amount": shape.amount_path,
    }
    required_paths = [*paths.values(), "tx_id"] if shape is DOCUMENT else paths.values()
    missing_paths = [F.when(F.isnull(member(path)), path) for path in required_paths]
    return F.struct(
        *(extract_field(path).alias(name) for name, path in paths.items()),
        extract_field("tx_id").alias("tx_id"),
        F.coalesce(*missing_paths).alias("missing"),
    )


def _display_field(field: str) -> Column:
    return display_text(
        f"fields.{field}", "clean_text", keep_spelling=field == "amount"
    )


def judge_replies(replies: DataFrame) -> DataFrame:
    """Add the ``shape`` for the data mode, its ``fields``, ``amount`` and any validation error."""
    shape = case_by_shape(
        lambda shape: F.col("data_mode") == shape.mode, lambda shape: shape.name
    )
    extracted = (
        clean_replies(replies)
        .withColumn("shape", shape)
        .withColumn("fields", case_by_shape(has_shape, _requested_fields))
        .withColumn("amount", to_amount(F.col("fields.amount.value")))
    )
    error = (
        F.when(F.isnull("document"), "not valid JSON")
        .when(~is_object(), "not a JSON object")
        .when(
            F.isnotnull("fields.missing"), F.concat(F.lit("missing "), "fields.missing")
        )
        .when(F.isnull("amount"), "the amount is not a number")
    )
    return with_columns_no_pushdown(extracted, error_message=error)


def validate_replies(replies: DataFrame) -> DataFrame:
    """Return each reply's ``status``: success with its payment, or error with a message."""
    is_valid = F.isnull("error_message")
    return judge_replies(replies).select(
        "reply_id",
        "data_mode",
        F.when(is_valid, "success").otherwise("error").alias("status"),
        F.when(is_valid, _display_field("user")).alias("user_id"),
        F.when(is_valid, _display_field("merchant")).alias("merchant_id"),
        F.when(is_valid, F.col("amount")).alias("amount"),
        "error_message",
    )


def render_previews(replies: DataFrame) -> DataFrame:
    """Render a preview of each valid reply, preserving the model's formatting of the amount."""
    display_columns = {
        f"shown_{field}": _display_field(field)
        for field in ("user", "merchant", "amount")
    }
    previews = {
        GRAPH: F.format_string(_EDGE_PREVIEW, *display_columns),
        DOCUMENT: F.col("clean_text"),
        KEYVALUE: F.format_string(_FLAT_PREVIEW, *display_columns),
    }
    valid_replies = (
        judge_replies(replies)
        .filter(F.isnull("error_message"))
        .withColumns(display_columns)
    )
    return valid_replies.select(
        "reply_id", "shape", case_by_shape(has_shape, previews.get).alias("preview")
    )


def build_reply_messages(validated: DataFrame) -> DataFrame:
    """Add an outgoing message to each validated reply, built from its payment fields only."""
    id_columns = {
        f"{field}_json": json_text(f"fields.{field}", "clean_text")
        for field in ("tx_id", "user", "merchant")
    }
    origin_columns = {
        "origin_id": F.col("reply_id").cast("string"),
        "msg_offset": F.col("reply_id"),
    }
    return route_transactions(validated.withColumns(id_columns | origin_columns))


def reply_outcomes(replies: DataFrame) -> DataFrame:
    """Compute the count and share of replies with each ``outcome`` per requested shape."""
    outcome = F.coalesce("error_message", F.lit("success")).alias("outcome")
    counts = (
        judge_replies(replies)
        .groupBy("shape", outcome)
        .agg(F.count("*").alias("reply_count"))
    )
    shape_total = F.sum("reply_count").over(Window.partitionBy("shape"))
    return counts.withColumn("share", F.col("reply_count") / shape_total)
