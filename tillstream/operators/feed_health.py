"""Feed diagnostics: offset gaps, late arrivals, duplicate ids, schema drift and latency."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.json_text import json_type, member, string_value
from tillstream.functions.times import (
    floor_to_multiple,
    to_micros,
    micros_between,
    seconds_between,
)
from tillstream.functions.values import MISSING_ID
from tillstream.operators.normalize import (
    is_accepted,
    validate_payloads,
    normalize_transactions,
    parse_payloads,
)
from tillstream.primitives.ordered import RunningAggregate, with_running_aggregates
from tillstream.primitives.quantiles import (
    percentile_position,
    value_at_rank,
    rank_values,
)
from tillstream.session import materialize
from tillstream.shapes import DOCUMENT, has_shape

_FIRST_LEVELS, _MOST_LEVELS = 4, 32


def find_offset_gaps(landing: DataFrame, retained: DataFrame) -> DataFrame:
    """Find offset ranges that never landed, and count the offsets the broker has ``retained``.

    Each landed offset also emits a marker for its two neighbours. This identifies the gap
    boundaries, so only those and the retained offsets between them need to be sorted.
    """
    partition_keys = ["source_topic", "source_partition"]
    offset = F.col("offset")
    step = F.col("step")
    is_landed = F.col("landed")
    markers = landing.withColumn("step", F.explode(F.lit([-1, 0, 1]))).select(
        *partition_keys, (F.col("source_offset") + step).alias("offset"), step
    )
    boundaries = (
        markers.union(
            retained.select("topic", "msg_partition", "msg_offset", F.lit(None))
        )
        .groupBy(*partition_keys, offset)
        .agg(
            (F.count_if(step == 0) > 0).alias("landed"),
            (F.max(step) - F.min(step) == 2).alias("enclosed"),
            F.count_if(step.isNull()).alias("held"),
        )
        .filter(~(is_landed & F.col("enclosed")))
    )
    with_gap_bounds = with_running_aggregates(
        materialize(boundaries),
        partition_keys,
        ["offset"],
        first_missing=RunningAggregate("max", F.when(is_landed, offset + 1)),
        last_missing=RunningAggregate(
            "min", F.when(is_landed, offset - 1), backward=True
        ),
    )
    return (
        with_gap_bounds.filter(
            ~is_landed & F.isnotnull("first_missing") & F.isnotnull("last_missing")
        )
        .groupBy(*partition_keys, "first_missing", "last_missing")
        .agg(
            (F.col("last_missing") - F.col("first_missing") + 1).alias("missing_count"),
            F.sum("held").alias("recoverable_count"),
        )
    )


def late_arrival_profile(
    messages: DataFrame,
    watermark_minutes: Sequence[int] = (0, 1, 10, 60, 1440),
    block_size: int = 2**18,
) -> DataFrame:
    """Count the messages that would be dropped as late, per topic and watermark delay.

    Lateness is how far a message's timestamp lags the maximum timestamp up to its offset. Offsets
    are unique, so each partition is split into blocks of offsets, and the running maximum of the
    preceding blocks is carried into each block.
    """
    partition_keys = ["topic", "msg_partition"]
    block_keys = ["topic", "msg_partition", "block"]
    running_max = RunningAggregate("max", F.col("msg_time"))
    with_block = messages.withColumn(
        "block", floor_to_multiple(F.col("msg_offset"), block_size)
    )
    prior_block_max = (
        with_block.groupBy(*block_keys)
        .agg(running_max.total().alias("msg_time"))
        .select(
            *block_keys, running_max.over(partition_keys, ["block"]).alias("carried")
        )
    )
    max_time = F.greatest(
        "msg_time", "carried", running_max.over(block_keys, ["msg_offset"])
    )
    with_lateness = with_block.join(prior_block_max, block_keys).withColumn(
        "lateness", micros_between("msg_time", max_time)
    )

    late_counts = [
        F.struct(
            F.lit(delay).alias("wait_minutes"),
            F.count_if(F.col("lateness") > to_micros(timedelta(minutes=delay))).alias(
                "late_count"
            ),
        )
        for delay in watermark_minutes
    ]
    per_topic = with_lateness.groupBy("topic").agg(
        F.count("*").alias("message_count"),
        (F.max("lateness") / 1e6).alias("max_lateness_seconds"),
        F.array(*late_counts).alias("waits"),
    )
    return per_topic.select("*", F.inline("waits")).select(
        "topic", "wait_minutes", "message_count", "late_count", "max_lateness_seconds"
    )


def find_duplicate_tx_ids(messages: DataFrame) -> DataFrame:
    """Find document ids sent more than once; ``conflicting`` flags those whose values differ."""
    documents = validate_payloads(messages).filter(is_accepted() & has_shape(DOCUMENT))
    return (
        documents.withColumn("tx_id", string_value(member("tx_id")))
        .filter(F.isnotnull("tx_id"))
        .groupBy("tx_id")
        .agg(
            F.count("*").alias("message_count"),
            F.count_distinct("user_id", "merchant_id", "amount").alias("version_count"),
            (F.count_distinct("user_id", "merchant_id", "amount") > 1).alias(
                "conflicting"
            ),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
        .filter(F.col("message_count") > 1)
    )


def payload_schema_drift(messages: DataFrame) -> DataFrame:
    """List each topic's JSON paths and types, with message count and first and last landing time.

    Messages are first aggregated by schema. Only one sample per schema is then flattened, level
    by level and to any depth; arrays are not traversed.
    """
    parsed = parse_payloads(messages).withColumn("value", member())
    objects = parsed.filter(F.col("json_kind") == "object")
    schema_hash = F.md5(F.schema_of_variant("value")).alias("structure")
    schema_samples = objects.groupBy("source_topic", schema_hash).agg(
        F.count("*").alias("message_count"),
        F.min("landed_at").alias("first_seen"),
        F.max("landed_at").alias("last_seen"),
        F.first("value").alias("value"),
    )
    paths = schema_samples.withColumns(
        {"json_path": F.lit(None).cast("string"), "json_type": F.lit("object")}
    )
    # Only unflattened objects enter the next pass, which doubles the depth up to _MOST_LEVELS.
    passes, levels = [], _FIRST_LEVELS
    while not passes or not paths.isEmpty():
        for _ in range(levels):
            paths = _explode_objects(paths)
        passes.append(materialize(paths))
        paths = passes[-1].filter(F.isnotnull("value"))
        levels = min(2 * levels, _MOST_LEVELS)

    # Deduplicate: a path may come from two passes or, if keys contain dots, twice from a message.
    return (
        reduce(DataFrame.union, passes)
        .filter(F.isnotnull("json_path"))
        .drop("value")
        .distinct()
        .groupBy("source_topic", "json_path", "json_type")
        .agg(
            F.sum("message_count").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _explode_objects(paths: DataFrame) -> DataFrame:
    """Add a row for each field of the objects in ``value``; only child objects keep a value."""

    def path_struct(path: Column, value_type: Column, value: Column) -> Column:
        return F.struct(
            path.alias("json_path"), value_type.alias("json_type"), value.alias("value")
        )

    def child_struct(entry: Column) -> Column:
        path = F.concat_ws(".", "json_path", entry["key"])
        value_type = json_type(entry["value"])
        return path_struct(
            path, value_type, F.when(value_type == "object", entry["value"])
        )

    parent = path_struct(
        F.col("json_path"), F.col("json_type"), F.lit(None).cast("variant")
    )
    entries = F.map_entries(F.try_variant_get("value", "$", "map<string,variant>"))
    path_structs = F.coalesce(
        F.array_append(F.transform(entries, child_struct), parent), F.array(parent)
    )
    other_columns = [
        name
        for name in paths.columns
        if name not in ("json_path", "json_type", "value")
    ]
    return paths.select(*other_columns, F.inline(path_structs))


def misrouted_payments(messages: DataFrame) -> DataFrame:
    """Find payments that lose their user id in curation because the topic implies another shape.

    These messages are accepted with defaults, so they never appear as rejects. The returned
    values come from parsing the payload again, ignoring the topic.
    """
    missing_user = normalize_transactions(messages).filter(
        F.col("user_id") == MISSING_ID
    )
    without_topic = missing_user.select(
        "raw_ref_id",
        "raw_payload",
        F.col("source_topic").alias("topic"),
        F.col("shape").alias("curated_shape"),
        F.lit("").alias("source_topic"),
    )
    return (
        normalize_transactions(without_topic)
        .filter(F.col("user_id") != MISSING_ID)
        .select(
            "raw_ref_id",
            "topic",
            "curated_shape",
            "shape",
            "user_id",
            "merchant_id",
            "amount",
        )
    )


def curation_latency(
    payments: DataFrame, schedule_interval: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Compute exact daily percentiles of the latency from event time to curation."""
    latency = F.col("latency")
    frequency = F.col("copies")
    latencies = payments.filter(F.isnotnull("event_time")).select(
        F.to_date("structured_at").alias("run_date"),
        seconds_between("event_time", "structured_at").alias("latency"),
    )
    is_overdue = latency > schedule_interval.total_seconds()
    return (
        rank_values(latencies, ["run_date"], "latency")
        .groupBy("run_date")
        .agg(
            F.sum(frequency).alias("tx_count"),
            value_at_rank("latency", percentile_position(50)).alias("p50_seconds"),
            value_at_rank("latency", percentile_position(95)).alias("p95_seconds"),
            F.max(latency).alias("max_seconds"),
            F.sum(F.when(is_overdue, frequency).otherwise(0)).alias("overdue_count"),
            F.sum(F.when(latency < 0, frequency).otherwise(0)).alias("future_count"),
        )
    )
