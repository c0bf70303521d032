"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream import schemas
from tillstream.jobs import (
    chains,
    curation,
    maintenance,
    prose_audit,
    publishing,
    stores,
)
from tillstream.learning import audit_flags, habits, risk_scores, segments
from tillstream.operators.history import transactions
from tillstream.plans.catalog import get_all_queries
from tillstream.session import configure, materialize
from tillstream.sources.files import stream_files
from tillstream.sources.history import stream_history
from tillstream.sources.tables import read_required
from tillstream.sources.topics import read_topics
from tillstream.streaming import (
    accounts,
    anomalies,
    audit_runs,
    feed,
    ingest,
    orders,
    velocity,
)

Reader = Callable[[SparkSession, str], DataFrame]


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a built-in query against a dataset directory."""
    queries = get_all_queries()
    if name not in queries:
        raise SystemExit(f"There is no query {name!r}; list-queries shows them all.")
    return queries[name](spark, data_dir)


def list_queries() -> str:
    """List the built-in queries."""
    return "\n".join(
        f"{name:28}{_get_job_summary(query_fn)}"
        for name, query_fn in get_all_queries().items()
    )


def _read_payments(spark: SparkSession, history: str) -> DataFrame:
    return materialize(transactions(read_required(spark, history, schemas.HISTORY)))


BATCH_JOBS = (
    list_queries,
    query,
    publishing.publish_replies,
    publishing.replay_history_to_topics,
    publishing.export_audit_batches,
    curation.curate_increment,
    curation.curate_and_audit,
    curation.curate_legacy_to_csv,
    curation.quarantine_rejects,
    curation.recurate_merge,
    chains.replies_to_history,
    chains.topics_to_latest_view,
    maintenance.compact_landing,
    maintenance.archive_landing,
    maintenance.backfill_landing,
    maintenance.import_history_csv,
    maintenance.salvage_history_files,
    maintenance.export_history_csv,
    stores.reload_order_store,
    stores.reload_identity_graph,
    stores.reload_session_store,
    stores.reload_links,
    stores.reload_watchlist,
    stores.update_rings,
    prose_audit.prose_audit,
    audit_flags.learn_audit_flags,
    audit_flags.score_audit_flags,
    habits.learn_outlier_scores,
    habits.score_outliers,
    risk_scores.learn_risk_scores,
    risk_scores.score_risks,
    segments.learn_spending_segments,
    segments.assign_segments,
)
STREAM_JOBS = (
    ingest.land_topics_stream,
    ingest.curate_stream,
    audit_runs.scheduled_audit_runs,
    feed.stream_feed_quality,
    feed.stream_drop_retries,
    feed.stream_user_totals,
    feed.stream_risky_transactions,
    velocity.stream_velocity_alerts,
    velocity.stream_spend_bursts,
    anomalies.stream_amount_anomalies,
    accounts.stream_session_store,
    accounts.stream_shared_ip_alerts,
    orders.stream_order_payments,
)

# Readers that load a DataFrame argument from its path, keyed by parameter name.
BATCH_READERS: dict[str, Reader] = {
    "payments": _read_payments,
    "verdicts": partial(read_required, schema=schemas.VERDICTS),
    "holders": partial(read_required, schema=schemas.HOLDERS),
    "accesses": partial(read_required, schema=schemas.ACCESSES),
}
STREAM_READERS: dict[str, Reader] = {
    "messages": read_topics,
    "history": stream_history,
    "writes": partial(stream_files, schema=schemas.SESSION_WRITES),
    "accesses": partial(stream_files, schema=schemas.ACCESSES),
    "documents": partial(stream_files, schema=schemas.ORDER_DOCUMENTS),
    "watchlist": partial(read_required, schema=schemas.WATCHLIST),
}
_OPTION_TYPES = {str: str, int: int, datetime: datetime.fromisoformat, DataFrame: str}


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. Parameters of unsupported types keep their defaults."""
    parser = argparse.ArgumentParser(
        "tillstream", description="Land, curate and audit payments."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in (*BATCH_JOBS, *STREAM_JOBS):
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=_get_job_summary(job),
            description=inspect.getdoc(job),
        )
        subparser.set_defaults(job=job)
        signature = inspect.signature(job)
        for parameter in signature.parameters.values():
            _add_option(subparser, parameter)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--save-to", help="write the result to this new Parquet folder"
            )
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    required = parameter.default is parameter.empty
    choices = get_args(annotation) if get_origin(annotation) is Literal else None
    # For ``X | None`` and ``Sequence[X]``, the option's value type is X.
    value_type = str if choices else next(iter(get_args(annotation)), annotation)
    if isinstance(value_type, type) and value_type in _OPTION_TYPES:
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_OPTION_TYPES[value_type],
            choices=choices,
            nargs="+" if get_origin(annotation) is Sequence else None,
            required=required,
            default=argparse.SUPPRESS,
            help=None if required else f"default: {parameter.default}",
        )


def _run_job(job: Callable, options: Mapping[str, object]) -> object:
    parameters = inspect.signature(job).parameters
    if not parameters:
        return job()
    spark = configure(
        SparkSession.builder.appName(f"tillstream {job.__name__}").getOrCreate()
    )
    readers = STREAM_READERS if job in STREAM_JOBS else BATCH_READERS
    arguments = {
        name: (
            readers[name](spark, value)
            if parameters[name].annotation is DataFrame
            else value
        )
        for name, value in options.items()
    }
    return job(spark, **arguments) if "spark" in parameters else job(**arguments)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show, save or await its result."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    output_path = options.pop("save_to", None)
    result = _run_job(options.pop("job"), options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(truncate=40)
    elif result is not None:
        print(result)
