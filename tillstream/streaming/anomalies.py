"""Streaming anomaly detection: score each amount against the user's earlier curation runs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillstream.functions.values import is_finite, is_known_id
from tillstream.operators.audit import MIN_BASELINE_ROWS, Z_SCORE_THRESHOLD
from tillstream.operators.history import transactions
from tillstream.primitives.keyed import (
    earliest_per_key,
    join_lookup,
    latest_per_key,
    filter_by_keys,
)
from tillstream.primitives.ordered import get_task_row_threshold
from tillstream.schemas import DOUBLE, LONG, TEXT, TIMESTAMP, layout
from tillstream.session import materialize, shuffle_partitions
from tillstream.sources.sinks import upsert_stream
from tillstream.sources.tables import (
    TOMBSTONE_COLUMN,
    KeyedTable,
    PartitionedTable,
    empty_table,
)

# Summary statistics of a set of amounts: count, mean, sum of squared deviations, min and max.
_MOMENTS_SCHEMA = layout(n=LONG, mean=DOUBLE, squares=DOUBLE, low=DOUBLE, high=DOUBLE)
# A user's latest run is stored separately from earlier runs, since the next batch may continue it.
_BASELINES_SCHEMA = layout(
    user_id=TEXT, structured_at=TIMESTAMP, earlier=_MOMENTS_SCHEMA, run=_MOMENTS_SCHEMA
)
_PAYMENTS_SCHEMA = layout(
    raw_ref_id=TEXT, user_id=TEXT, structured_at=TIMESTAMP, amount=DOUBLE
)
_RUN_KEYS = ["user_id", "structured_at"]
_NUM_BUCKETS = 16
_SLOTS_PER_TASK = 512


def anomaly_alerts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`stream_amount_anomalies`."""
    schema = layout(
        raw_ref_id=TEXT,
        user_id=TEXT,
        amount=DOUBLE,
        baseline_count=LONG,
        baseline_mean=DOUBLE,
        z_score=DOUBLE,
    )
    return KeyedTable(spark, path, schema, ["raw_ref_id"])


def stream_amount_anomalies(
    history: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Alert on amounts that are z-score outliers against the user's earlier curation runs.

    Baselines and payments are stored in bucketed tables under the checkpoint directory. When runs
    arrive in order, as curation writes them, each batch's moments are merged into the baselines.
    If a payment predates its user's latest run, only that user's history is rescored.

    Most payments are scored in the task that computes their user's baselines. Payments of skewed
    users, too many for one task, are pre-aggregated per run and joined to their baselines later.
    """
    spark = history.sparkSession
    alerts_table = anomaly_alerts_table(spark, output)
    baselines_table = _get_bucketed_table(
        spark, f"{checkpoint}/baselines", _BASELINES_SCHEMA, "user_id"
    )
    # No rebalance needed: deduplication already spreads the payments evenly over well-sized tasks.
    payments_table = _get_bucketed_table(
        spark, f"{checkpoint}/payments", _PAYMENTS_SCHEMA, "raw_ref_id", rebalance=False
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(transactions(batch_df))
        new_payments = materialize(
            _filter_new_or_earlier_payments(
                incoming_df,
                payments_table.read(batch_id, payments_table.parts_of(incoming_df)),
            )
        )
        baselines = baselines_table.read(
            batch_id, baselines_table.parts_of(new_payments)
        )
        payments = new_payments.select(*_PAYMENTS_SCHEMA.names)
        stale_users = materialize(
            _find_users_with_stale_baselines(new_payments, baselines)
        )
        stale_alerts = empty_table(spark, alerts_table.schema)
        if not stale_users.isEmpty():
            stale_alerts = filter_by_keys(
                alerts_table.read(batch_id), stale_users, ["user_id"]
            )
            previous_payments = filter_by_keys(
                payments_table.read(batch_id), stale_users, ["user_id"]
            )
            payments = materialize(
                transactions(payments.unionByName(previous_payments))
            )
            baselines = baselines.join(stale_users, "user_id", "left_anti")

        valid_payments = payments.filter(is_finite("amount") & is_known_id("user_id"))
        is_skewed = _is_skewed_user(valid_payments)
        runs = materialize(
            _compute_runs_with_baselines(valid_payments, is_skewed, baselines)
        )
        latest_baselines = latest_per_key(
            runs.select(*_BASELINES_SCHEMA.names), ["user_id"], ["structured_at"]
        )
        outliers = _find_outliers(valid_payments.filter(is_skewed), runs)
        alerts_table.upsert(
            _build_replacement_changes(outliers, stale_alerts, "raw_ref_id"), batch_id
        )
        baselines_table.upsert(
            _build_replacement_changes(latest_baselines, stale_users, "user_id"),
            batch_id,
        )
        payments_table.upsert(new_payments, batch_id)

    payment_stream = history.select(*_PAYMENTS_SCHEMA.names)
    return upsert_stream(
        payment_stream, alerts_table, f"{checkpoint}/progress", every, process_batch
    )


def _get_bucketed_table(
    spark: SparkSession, path: str, schema: StructType, key: str, rebalance: bool = True
) -> PartitionedTable:
    bucket = F.pmod(F.xxhash64(key), F.lit(_NUM_BUCKETS))
    return PartitionedTable(
        spark, path, schema, [key], part=bucket, rebalance=rebalance
    )


def _filter_new_or_earlier_payments(
    incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return payments that are new or were curated before the ``stored`` row with the same ID."""
    existing_df = filter_by_keys(existing_df, incoming_df, ["raw_ref_id"])
    stored_run_keys = existing_df.select(
        "raw_ref_id", F.struct(*_RUN_KEYS).alias("stored")
    )
    is_earlier = F.col("structured_at") < F.col("stored.structured_at")
    return incoming_df.join(stored_run_keys, "raw_ref_id", "left").filter(
        F.isnull("stored") | is_earlier
    )


def _find_users_with_stale_baselines(
    new_payments: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Return the users whose baselines are invalidated by out-of-order payments."""
    first_runs = new_payments.groupBy("user_id").agg(
        F.min("structured_at").alias("first_run")
    )
    stale_baselines = baselines.join(first_runs, "user_id").filter(
        "first_run < structured_at"
    )
    return (
        stale_baselines.select("user_id")
        .union(new_payments.select("stored.user_id").dropna())
        .distinct()
    )


def _build_replacement_changes(
    upserts: DataFrame, stale_df: DataFrame, key: str
) -> DataFrame:
    """Return ``upserts`` plus tombstones for keys that appear only in ``stale_df``."""
    tombstones = stale_df.select(key, F.lit(True).alias(TOMBSTONE_COLUMN))
    changes = upserts.withColumn(TOMBSTONE_COLUMN, F.lit(False)).unionByName(
        tombstones, allowMissingColumns=True
    )
    return earliest_per_key(changes, [key], [TOMBSTONE_COLUMN])


def _is_skewed_user(payments: DataFrame) -> Column:
    """Return a predicate for users who may exceed the mean rows per task or the task row threshold.

    Payments are counted per user hash slot, so the result stays small for any number of users.
    """
    num_tasks = shuffle_partitions(payments.sparkSession)
    slot = F.pmod(F.xxhash64("user_id"), F.lit(_SLOTS_PER_TASK * num_tasks))
    slot_counts = materialize(payments.groupBy(slot.alias("slot")).count())
    (total,) = slot_counts.agg(F.zeroifnull(F.sum("count"))).first()
    skewed_slots = slot_counts.filter(
        F.col("count") > min(total // num_tasks, get_task_row_threshold(payments))
    )
    return slot.isin([row.slot for row in skewed_slots.collect()])


def _compute_runs_with_baselines(
    payments: DataFrame, is_skewed: Column, baselines: DataFrame
) -> DataFrame:
    """Compute ``run`` and ``earlier`` moments for each user's latest run and runs with outliers.

    Payments matching ``is_skewed`` are aggregated to one row per run. Other payments remain
    individual rows with their ID and amount.
    """
    count, amount = F.count("*"), F.col("amount")
    skewed_df = payments.filter(is_skewed)
    unskewed_df = payments.filter(~is_skewed)
    skewed_moments = skewed_df.groupBy(*_RUN_KEYS).agg(
        _build_moments_struct(
            count,
            F.avg("amount"),
            F.var_pop("amount") * count,
            F.min("amount"),
            F.max("amount"),
        ).alias("part")
    )
    stored_moments = baselines.join(
        payments.select("user_id").distinct(), "user_id", "left_semi"
    ).select(
        "user_id", F.stack(F.lit(2), F.lit(None), "earlier", "structured_at", "run")
    )
    partial_moments = F.coalesce(
        "part", _build_moments_struct(F.lit(1), amount, F.lit(0.0), amount, amount)
    )

    # The stored moments of earlier runs have no timestamp, so they sort first.
    sort_key = F.coalesce(F.unix_micros("structured_at"), F.lit(-(2**62)))
    user_window = Window.partitionBy("user_id").orderBy("moment")
    return (
        stored_moments.toDF(*skewed_moments.columns)
        .union(skewed_moments)
        .filter(F.col("part.n") > 0)
        .unionByName(unskewed_df, allowMissingColumns=True)
        .repartition("user_id")
        .withColumn("moment", sort_key)
        .withColumn("pivot", F.first(F.coalesce("part.mean", amount)).over(user_window))
        .withColumn("part", partial_moments)
        .select(
            *_PAYMENTS_SCHEMA.names,
            F.lead("structured_at").over(user_window).alias("next_at"),
            _pool_moments(
                user_window.rangeBetween(Window.unboundedPreceding, -1)
            ).alias("earlier"),
            _pool_moments(
                user_window.rangeBetween(Window.currentRow, Window.currentRow)
            ).alias("run"),
        )
        .filter(F.isnotnull("structured_at"))
        # Deduplicate: a run that continues a stored run appears twice.
        .filter(F.isnotnull(amount) | ~F.equal_null("structured_at", "next_at"))
        .filter(F.isnull("next_at") | _is_outlier("run.low") | _is_outlier("run.high"))
        .drop("next_at")
    )


def _build_moments_struct(*stats: Column) -> Column:
    return F.struct(
        *(stat.alias(name) for name, stat in zip(_MOMENTS_SCHEMA.names, stats))
    )


def _pool_moments(frame: Window) -> Column:
    """Merge partial moments over a frame, centered on a nearby pivot for numerical stability."""
    weight = F.col("part.n")
    offset = F.col("part.mean") - F.col("pivot")
    count = F.sum(weight).over(frame)
    mean_offset = F.sum(weight * offset).over(frame) / count
    sum_squares = F.sum(F.col("part.squares") + weight * offset * offset).over(frame)
    return _build_moments_struct(
        count,
        F.col("pivot") + mean_offset,
        sum_squares - count * mean_offset * mean_offset,
        F.min("part.low").over(frame),
        F.max("part.high").over(frame),
    )


def _z_score(amount_col: str) -> Column:
    stddev = F.sqrt(F.try_divide("earlier.squares", F.col("earlier.n") - 1))
    return F.try_divide(F.col(amount_col) - F.col("earlier.mean"), stddev)


def _is_outlier(amount_col: str) -> Column:
    has_valid_baseline = (F.col("earlier.n") >= MIN_BASELINE_ROWS) & (
        F.col("earlier.low") < F.col("earlier.high")
    )
    z_score = _z_score(amount_col)
    return (
        has_valid_baseline & ~F.isnan(z_score) & (F.abs(z_score) >= Z_SCORE_THRESHOLD)
    )


def _find_outliers(skewed_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Return alerts for outliers in ``skewed_df`` and in the individual payment rows of ``runs``."""
    baselines = runs.filter(F.isnull("amount")).select(*_RUN_KEYS, "earlier")
    return (
        join_lookup(skewed_df, baselines, _RUN_KEYS)
        .unionByName(runs.filter(F.isnotnull("amount")).drop("run"))
        .filter(_is_outlier("amount"))
        .select(
            *_PAYMENTS_SCHEMA.names, "earlier.*", _z_score("amount").alias("z_score")
        )
        .withColumnsRenamed({"n": "baseline_count", "mean": "baseline_mean"})
    )
