"""Jobs that load the serving stores: orders, the identity graph, sessions, links and rings.

Each reload overwrites the whole store, so reloads are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.operators.identity import (
    build_identity_graph,
    identifier_hubs,
    identifier_uses,
    shared_identifier_links,
)
from tillstream.operators.orders import current_orders
from tillstream.operators.rings import (
    compare_rings,
    linked_account_rings,
    compute_ring_changes,
    watchlist,
)
from tillstream.operators.sessions import build_session_snapshot
from tillstream.session import materialize
from tillstream.sources import storage
from tillstream.sources.tables import (
    TOMBSTONE_COLUMN,
    KeyedTable,
    read_required,
    replace_snapshot,
    replace_tables_atomically,
)


def reload_order_store(spark: SparkSession, documents: str, store: str) -> None:
    """Replace the order store with the current version of every nested order."""
    orders = current_orders(read_required(spark, documents, schemas.ORDER_DOCUMENTS))
    replace_snapshot(orders.select(*schemas.ORDER_DOCUMENTS.names), store)


def reload_identity_graph(
    spark: SparkSession, holders: str, accesses: str, store: str
) -> None:
    """Atomically replace the ``vertices`` and ``edges`` tables of the identity graph."""
    vertices, edges = build_identity_graph(
        read_required(spark, holders, schemas.HOLDERS),
        read_required(spark, accesses, schemas.ACCESSES),
    )
    replace_tables_atomically(spark, store, vertices=vertices, edges=edges)


def reload_session_store(spark: SparkSession, writes: str, store: str) -> None:
    """Replace the session store with one key-value pair per active session."""
    write_log = read_required(spark, writes, schemas.SESSION_WRITES)
    replace_snapshot(build_session_snapshot(write_log), store)


def reload_links(spark: SparkSession, accesses: str, store: str) -> None:
    """Replace the customer ``links`` and the ``hubs`` report of identifiers excluded from them."""
    uses = materialize(
        identifier_uses(read_required(spark, accesses, schemas.ACCESSES))
    )
    replace_tables_atomically(
        spark, store, links=shared_identifier_links(uses), hubs=identifier_hubs(uses)
    )


def reload_watchlist(
    spark: SparkSession, holders: str, accesses: str, store: str
) -> None:
    """Replace the watchlist of high-risk customers and the customers directly linked to them."""
    uses = identifier_uses(read_required(spark, accesses, schemas.ACCESSES))
    account_holders = read_required(spark, holders, schemas.HOLDERS)
    replace_snapshot(watchlist(shared_identifier_links(uses), account_holders), store)


def ring_table(spark: SparkSession, store: str) -> KeyedTable:
    """Return the table that maps each linked customer to their ring."""
    return KeyedTable(spark, f"{store}/rings", schemas.RINGS, ["customer_id"])


def apply_accesses(accesses: DataFrame, store: str) -> DataFrame:
    """Incrementally update the stored rings from new accesses; return the changed customers.

    The store tracks which customer used which identifier. That table is written last, so a failed
    run is safe to retry. After a successful run, reapplying the same accesses is a no-op.
    """
    spark = accesses.sparkSession
    rings = ring_table(spark, store)
    keys = schemas.IDENTIFIER_USES.names
    uses_table = KeyedTable(
        spark, f"{store}/identifier_uses", schemas.IDENTIFIER_USES, keys
    )
    new_uses = materialize(
        identifier_uses(accesses).join(uses_table.read(), keys, "left_anti")
    )
    if storage.list_versions(spark, rings.path):
        changes = compute_ring_changes(rings.read(), uses_table.read(), new_uses)
    else:
        changes = compare_rings(rings.read(), linked_account_rings(new_uses))
    changes = materialize(changes)
    rings.upsert(
        changes.select(
            "customer_id",
            F.col("new_ring_id").alias("ring_id"),
            F.col("new_ring_size").alias("ring_size"),
            F.isnull("new_ring_id").alias(TOMBSTONE_COLUMN),
        )
    )
    uses_table.upsert(new_uses)
    return changes


def update_rings(spark: SparkSession, accesses: str, store: str) -> DataFrame:
    """Apply a directory of new accesses to the stored rings; return the changed customers."""
    return apply_accesses(read_required(spark, accesses, schemas.ACCESSES), store)
