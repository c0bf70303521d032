"""Readers for a dataset directory, with a ``<name>.parquet`` file or directory per input table."""

from pyspark.sql import DataFrame, SparkSession

from tillstream import schemas
from tillstream.session import configure
from tillstream.sources import storage
from tillstream.sources.files import stream_files

TABLES = {
    "account_accesses": schemas.ACCESSES,
    "account_holders": schemas.HOLDERS,
    "audit_calls": schemas.AUDIT_CALLS,
    "audit_verdicts": schemas.VERDICTS,
    "history_lines": schemas.HISTORY_LINES,
    "landing_zone": schemas.LANDING,
    "legacy_landing": schemas.LEGACY_LANDING,
    "model_replies": schemas.REPLIES,
    "order_documents": schemas.ORDER_DOCUMENTS,
    "session_writes": schemas.SESSION_WRITES,
    "topic_messages": schemas.MESSAGES,
    "tx_history": schemas.HISTORY,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a dataset table."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table. Tables owned by other systems use the schema stored in their files."""
    reader = configure(spark).read
    if table_name in TABLES:
        reader = reader.schema(TABLES[table_name])
    return reader.parquet(table_path(data_dir, table_name))


def load_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table as a file stream."""
    path = table_path(data_dir, table_name)
    if not storage.exists(configure(spark), path):
        raise FileNotFoundError(path)
    return stream_files(spark, path, TABLES[table_name])
