"""Landing zone operators: decoding, fingerprinting, deduplication and missing offset detection."""

from datetime import datetime
from functools import partial, reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.fingerprints import numbered_fingerprint, offset_fingerprint
from tillstream.functions.times import timestamp_literal
from tillstream.primitives.keyed import earliest_per_key, join_lookup
from tillstream.primitives.ordered import (
    RunningAggregate,
    replicate_rows,
    with_running_aggregates,
)
from tillstream.session import materialize

OFFSET_KEY_COLUMNS = ("source_topic", "source_partition", "source_offset")
_LEGACY_ORDER = ("landed_at", "source_topic", "raw_payload")


def to_landing_rows(
    messages: DataFrame, landed_at: datetime | None = None, **extra_columns: Column
) -> DataFrame:
    """Convert messages to landing rows: decoded but unparsed, with the batch timestamp.

    Malformed UTF-8 becomes U+FFFD, so that every Parquet reader can open the result.
    ``extra_columns`` are additional columns to compute from the message.
    """
    return messages.select(
        F.col("topic").alias("source_topic"),
        F.make_valid_utf8(F.col("msg_value").cast("string")).alias("raw_payload"),
        (timestamp_literal(landed_at) if landed_at else F.current_timestamp()).alias(
            "landed_at"
        ),
        F.col("msg_partition").alias("source_partition"),
        F.col("msg_offset").alias("source_offset"),
        F.col("msg_time").alias("event_time"),
        *(value.alias(name) for name, value in extra_columns.items()),
    )


def fingerprint_rows(
    landing: DataFrame, scheme: Literal["offset", "occurrence", "ordinal"] = "offset"
) -> DataFrame:
    """Add ``raw_ref_id`` to every landed row.

    ``offset`` hashes the topic, partition and offset, and is the recommended scheme. For the
    legacy layout, ``occurrence`` numbers identical rows and is also stable. ``ordinal`` numbers
    the whole table; it reproduces the legacy history's ids, which shift whenever an earlier row
    is added.
    """
    if scheme == "offset":
        return landing.withColumn("raw_ref_id", offset_fingerprint())
    row_counts = landing.groupBy(*_LEGACY_ORDER).agg(F.count("*").alias("copies"))
    if scheme == "occurrence":
        numbered = replicate_rows(row_counts, "copies", "occurrence")
    elif scheme == "ordinal":
        prior_count = RunningAggregate("sum", F.col("copies"))
        with_prior_count = with_running_aggregates(
            materialize(row_counts), [], _LEGACY_ORDER, earlier=prior_count
        )
        numbered = replicate_rows(with_prior_count, "copies", "occurrence").withColumn(
            "ordinal", F.zeroifnull("earlier") + F.col("occurrence")
        )
    else:
        raise ValueError(f"Unknown fingerprint scheme: {scheme!r}")
    return numbered.select(
        scheme, numbered_fingerprint(scheme).alias("raw_ref_id"), *_LEGACY_ORDER
    )


def deduplicate_messages(landing: DataFrame) -> DataFrame:
    """Keep the earliest row per fingerprint, with the number of times it landed in ``landings``."""
    return earliest_per_key(
        fingerprint_rows(landing),
        ["raw_ref_id"],
        ["landed_at"],
        F.count("*").alias("landings"),
    )


def union_landings(*landings: DataFrame) -> DataFrame:
    """Union landing tables, tagging each row's ``layout`` as ``current`` or ``legacy``."""
    tagged_dfs = [
        df.withColumn(
            "layout", F.lit("current" if "source_offset" in df.columns else "legacy")
        )
        for df in landings
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def deduplicate_landings(landing: DataFrame) -> DataFrame:
    """Keep the earliest row per topic, partition, offset and payload, and add ``landing_date``."""
    deduplicated = earliest_per_key(
        landing, [*OFFSET_KEY_COLUMNS, "raw_payload"], ["landed_at"]
    )
    return deduplicated.withColumn("landing_date", F.to_date("landed_at"))


def find_missing_messages(retained: DataFrame, landing: DataFrame) -> DataFrame:
    """Return the ``retained`` rows whose offset is missing from ``landing``, with the ``cause``.

    The cause is ``gap`` if the offset is below the partition's highest landed offset, and
    ``backlog`` otherwise.
    """
    partition_keys = OFFSET_KEY_COLUMNS[:2]
    max_offsets = landing.groupBy(*partition_keys).agg(
        F.max("source_offset").alias("furthest")
    )
    missing = retained.join(
        landing.select(*OFFSET_KEY_COLUMNS).distinct(),
        list(OFFSET_KEY_COLUMNS),
        "left_anti",
    )
    cause = F.when(F.col("source_offset") < F.col("furthest"), "gap").otherwise(
        "backlog"
    )
    return join_lookup(missing, max_offsets, partition_keys, "left").select(
        *retained.columns, cause.alias("cause")
    )
