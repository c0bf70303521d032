"""Test table replacement, upserts and the serving stores built on them."""

import json
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    get_expected_rows,
    create_df,
    collect_dicts,
    collect_sorted_tuples,
)
from tillstream import schemas
from tillstream.jobs import stores
from tillstream.operators.sessions import latest_active_sessions
from tillstream.plans.commerce import queries
from tillstream.sources import storage
from tillstream.sources.tables import (
    TOMBSTONE_COLUMN,
    KeyedTable,
    PartitionedTable,
    append_rows,
    read_table,
    replace_snapshot,
    replace_tables_atomically,
)

KEY_VALUE_SCHEMA = schemas.layout(key=schemas.TEXT, value=schemas.LONG)
CHANGE_SCHEMA = schemas.layout(KEY_VALUE_SCHEMA, **{TOMBSTONE_COLUMN: schemas.BOOLEAN})


def test_failed_replacement_preserves_previous_snapshot(spark, tmp_path):
    replace_snapshot(create_df(spark, KEY_VALUE_SCHEMA, [("old", 1)]), str(tmp_path))
    failing_df = spark.range(100).selectExpr(
        "'new' key", "if(id < 99, id, raise_error('stop')) value"
    )
    with pytest.raises(Exception, match="stop"):
        replace_snapshot(failing_df, str(tmp_path))
    assert collect_sorted_tuples(
        read_table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    ) == [("old", 1)]
    replace_snapshot(create_df(spark, KEY_VALUE_SCHEMA, []), str(tmp_path))
    assert read_table(spark, str(tmp_path), KEY_VALUE_SCHEMA).isEmpty()


@pytest.mark.parametrize("moves", range(6))
def test_multi_table_replacement_is_atomic_at_every_failure_point(
    spark, tmp_path, monkeypatch, moves
):
    def replace_tables(value):
        df = create_df(spark, KEY_VALUE_SCHEMA, [("key", value)])
        replace_tables_atomically(spark, str(tmp_path), one=df, two=df)

    replace_tables(1)
    remaining_moves = [storage.move] * moves
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(storage, "move", lambda *args: remaining_moves.pop()(*args))
        replace_tables(2)

    paths = [tmp_path / "one", tmp_path / "two"]
    expected = [("key", 2 if moves else 1)]
    assert [
        collect_sorted_tuples(read_table(spark, str(path), KEY_VALUE_SCHEMA))
        for path in paths
    ] == [expected] * 2
    assert (
        len({pq.read_table(path)["value"][0] for path in paths if path.exists()}) <= 1
    )
    append_rows(create_df(spark, KEY_VALUE_SCHEMA, [("more", 0)]), str(paths[1]))
    assert collect_sorted_tuples(spark.read.parquet(*map(str, paths))) == [
        *expected,
        *expected,
        ("more", 0),
    ]


def test_upsert_compacts_only_affected_partitions(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], 2, part=F.length("key")
    )
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [("a", 0), ("b", 0), ("long", 0)]))
    for value in range(1, 5):
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [("a", value)]))
    assert (
        len(list(tmp_path.rglob("_part=4")))
        == len(table.read(parts=[1]).inputFiles())
        == 1
    )
    assert collect_sorted_tuples(table.read()) == [("a", 4), ("b", 0), ("long", 0)]


@pytest.mark.parametrize("is_partitioned", [False, True])
def test_keyed_table_matches_dict_across_compactions_and_skips_replays(
    spark, tmp_path, is_partitioned
):
    table_factory = (
        partial(PartitionedTable, part=F.hash("key") % 2)
        if is_partitioned
        else KeyedTable
    )
    table = table_factory(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], fold_every=3)
    batches = [
        {"a": 1, None: 2},
        {"a": None, "b": 3},
        {"a": 4, None: 5},
        {None: None},
        {"c": None},
    ]
    state, expected_snapshots = {}, []
    for batch_id, batch in enumerate(batches):
        changes = [(key, value, value is None) for key, value in batch.items()]
        table.upsert(create_df(spark, CHANGE_SCHEMA, changes), batch_id)
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [("replayed", 0)]), batch_id)
        state = {
            key: value for key, value in (state | batch).items() if value is not None
        }
        expected_snapshots.append(list(state.items()))
        assert_same_rows(collect_sorted_tuples(table.read()), expected_snapshots[-1])
    assert_same_rows(collect_sorted_tuples(table.read(before=3)), expected_snapshots[2])
    with pytest.raises(ValueError, match="another checkpoint"):
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, []), 0)


def test_reload_overwrites_order_store_and_fails_on_missing_source(
    spark, awkward, sample, tmp_path
):
    for data_dir in (sample, awkward, awkward):
        stores.reload_order_store(
            spark, str(data_dir / "order_documents.parquet"), str(tmp_path)
        )
    with pytest.raises(AnalysisException):
        stores.reload_order_store(spark, str(tmp_path / "mistyped"), str(tmp_path))
    stored_ids = collect_sorted_tuples(
        read_table(spark, str(tmp_path), schemas.ORDER_DOCUMENTS), "insert_id"
    )
    assert stored_ids == sorted(
        (row["insert_id"],) for row in get_expected_rows(awkward, "current_orders")
    )


def test_stored_graph_has_no_dangling_edges_and_reports_hubs(spark, awkward, tmp_path):
    holders_path = str(awkward / "account_holders.parquet")
    accesses_path = str(awkward / "account_accesses.parquet")
    stores.reload_identity_graph(spark, holders_path, accesses_path, str(tmp_path))
    stores.reload_links(spark, accesses_path, str(tmp_path))

    vertices_df = read_table(spark, f"{tmp_path}/vertices", schemas.VERTICES)
    vertices = set(collect_sorted_tuples(vertices_df, "vertex_label", "vertex_id"))
    dst_labels = {"ACCESSED_FROM": "IPAddress", "REGISTERED_DEVICE": "Device"}
    for edge_type, src, dst, _ in collect_sorted_tuples(
        read_table(spark, f"{tmp_path}/edges", schemas.EDGES)
    ):
        assert {("Customer", src), (dst_labels[edge_type], dst)} <= vertices
    hubs_df = read_table(spark, f"{tmp_path}/hubs", schemas.HUBS)
    assert_same_rows(
        collect_dicts(hubs_df), get_expected_rows(awkward, "identifier_hubs")
    )


def test_session_store_holds_latest_writes_with_reserialized_values(spark, dataset):
    sessions_df = queries.reload_session_store(spark, str(dataset))
    expected = [
        row
        for row in get_expected_rows(dataset, "decoded_writes")
        if row.pop("is_last")
    ]
    assert_same_rows(collect_dicts(sessions_df.select(*expected[0])), expected)
    for row in collect_dicts(sessions_df):
        session_value = json.loads(row["session_value"])
        assert json.loads(session_value.pop("items_in_cart")) == row["cart"]
        fields = ("customer_id", "ip_address", "device_id", "current_page")
        assert session_value == {name: row[name] for name in fields}


def test_session_parsing_requires_strict_json_and_keeps_last_duplicate_key(spark):
    # These session values are synthetic.
    session_values = {
        "repeats": '{"current_page": "/a", "customer_id": "other", "current_page": "/b"}',
        "nan": '{"current_page": "/a", "score": NaN}',
        "mixed": json.dumps(
            {"current_page": 3, "items_in_cart": '["a", ["b"], null, "a"]'}
        ),
    }
    writes = [
        (f"session:active:{key}", value, at(), 1)
        for key, value in session_values.items()
    ]
    sessions_df = latest_active_sessions(
        create_df(spark, schemas.SESSION_WRITES, writes)
    )
    assert collect_sorted_tuples(
        sessions_df, "customer_id", "current_page", "cart"
    ) == [
        ("mixed", None, ["a", "a"]),
        ("repeats", "/b", []),
    ]


def test_rings_merge_then_split_when_shared_ip_becomes_hub(spark, tmp_path):
    def apply_ip_accesses(ip_address, *customer_ids):
        rows = [
            (0, customer_id, ip_address, None, None) for customer_id in customer_ids
        ]
        return collect_sorted_tuples(
            stores.apply_accesses(
                create_df(spark, schemas.ACCESSES, rows), str(tmp_path)
            )
        )

    apply_ip_accesses("home", "a", "b")
    assert apply_ip_accesses("cafe", "b", "c") == [
        ("a", "a", 2, "a", 3),
        ("b", "a", 2, "a", 3),
        ("c", None, None, "a", 3),
    ]
    guest_ids = [f"guest{n}" for n in range(19)]
    assert apply_ip_accesses("cafe", *guest_ids) == [
        ("a", "a", 3, "a", 2),
        ("b", "a", 3, "a", 2),
        ("c", "a", 3, None, None),
    ]
    assert apply_ip_accesses("cafe", *guest_ids) == []
    assert collect_sorted_tuples(stores.ring_table(spark, str(tmp_path)).read()) == [
        ("a", "a", 2),
        ("b", "a", 2),
    ]
