"""Hand-written boundary tests for query thresholds and time windows."""

import json
from datetime import date, datetime

import pytest

from tests.awkward import write_dataset
from tests.support import INF, NAN, at, collect_sorted_tuples
from tillstream.plans.catalog import get_all_queries
from tillstream.shapes import GRAPH, KEYVALUE

TICK = 1e-6


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, *columns: str, **tables: list) -> list[tuple]:
        data_dir = write_dataset(tmp_path, **tables)
        return collect_sorted_tuples(
            get_all_queries()[name](spark, str(data_dir)), *columns
        )

    return run_query


def history(*payments: tuple) -> list[tuple]:
    """Build history rows with sequential IDs from (user, merchant, amount, timestamp) tuples."""
    return [
        (f"{n:03}", *payment[:3], at(), None, payment[3])
        for n, payment in enumerate(payments)
    ]


def orders(*documents: tuple) -> list[dict]:
    """Build order documents from (order_id, amount, line_items, created_at) tuples.

    The order ID is also used as the customer ID. Insert IDs follow argument order.
    """
    return [
        {
            "insert_id": insert_id,
            "order_id": order_id,
            "customer_id": order_id,
            "txn": {"amount": amount},
            "line_items": line_items,
            "metadata": {"created_at": created_at.replace(tzinfo=None).isoformat()},
        }
        for insert_id, (order_id, amount, line_items, created_at) in enumerate(
            documents
        )
    ]


def test_cart_conversion_window_is_one_day_inclusive(run):
    delays = {"early": -TICK, "at once": 0, "just": 86_400, "late": 86_400 + TICK}
    cart = json.dumps({"items_in_cart": '["a", "a", "b"]'})
    assert run(
        "cart_conversion",
        session_writes=[
            (f"session:active:{name}", cart, at(), n) for n, name in enumerate(delays)
        ],
        order_documents=orders(
            *((name, 1.0, [("a", 0, 1.0)], at(delay)) for name, delay in delays.items())
        ),
    ) == [("a", 4, 2, 0.5), ("b", 4, 0, 0.0)]


def test_order_documents_sort_lines_truncate_quantities_and_allow_empty_orders(run):
    actual = run(
        "build_order_documents",
        "order_id",
        "line_items.sku",
        "line_items.quantity",
        "line_items.price",
        "metadata.created_at",
        orders=[(1, 7, 9.0, datetime(1996, 1, 2)), (2, None, None, None)],
        lineitem=[
            (1, 5, 2, -2.5, 5.0),
            (1, 6, None, 0.0, 5.0),
            (1, 4, 2, INF, 5.0),
            (3, 1, 1),
        ],
    )
    assert actual == [
        ("1", ["6", "4", "5"], [0, None, -2], [None, 0.0, -2.0], "1996-01-02T00:00:00"),
        ("2", [], [], [], None),
    ]


def test_message_is_late_only_beyond_allowed_lateness_within_partition(run):
    partition_times = [(0, 600), (0, 540), (0, 540 - TICK), (0, 600), (1, 0)]
    messages = [
        ("t", partition, n, None, None, at(s), 0)
        for n, (partition, s) in enumerate(partition_times)
    ]
    actual = run(
        "late_arrival_profile", "wait_minutes", "late_count", topic_messages=messages
    )
    assert actual == [(0, 2), (1, 1), (10, 0), (60, 0), (1440, 0)]


def test_spike_requires_ten_payments_triple_baseline_and_week_of_history(run):
    merchant_counts = {
        "just": {0: 28, 7: 12},
        "too busy before": {0: 29, 7: 12},
        "too few": {0: 1, 7: 9},
        "too new": {1: 1, 7: 10},
        "after a pause": {-1: 99, 7: 10},
    }
    payments = [
        (merchant, day)
        for merchant, daily_counts in merchant_counts.items()
        for day, n in daily_counts.items()
        for _ in range(n)
    ]
    rows = history(*(("u", merchant, 1.0, at(days=day)) for merchant, day in payments))
    assert run("merchant_volume_spikes", tx_history=rows) == [
        ("after a pause", date(2025, 3, 8), 10, 0, None),
        ("just", date(2025, 3, 8), 12, 28, 3.0),
    ]


def test_order_mismatches_report_first_problem_with_half_cent_tolerance(run):
    line_items = [(None, 2, 0.5), ("a", -1, 1.0)]
    cases = [
        ("amended", 9.0, line_items),
        ("amended", 0.005, line_items),
        ("off", 0.0051, line_items),
    ]
    cases += [
        ("empty", None, []),
        ("null line", NAN, [*line_items, None]),
        ("unpriced", INF, line_items),
    ]
    documents = orders(*((*case, at()) for case in cases))
    assert run(
        "order_total_mismatches", "order_id", "problem", order_documents=documents
    ) == [
        ("empty", "no_lines"),
        ("null line", "bad_line"),
        ("off", "mismatch"),
        ("unpriced", "no_amount"),
    ]


def test_payment_is_misrouted_only_when_topic_schema_drops_user_id(run):
    flat_payload = '{"user_id": "u", "merchant_id": "m", "amount": 2}'
    messages = [
        (GRAPH.topic, flat_payload),
        (KEYVALUE.topic, flat_payload),
        (GRAPH.topic, "{}"),
    ]
    landing_rows = [
        (*message, at(), 0, offset, at()) for offset, message in enumerate(messages)
    ]
    actual = run(
        "misrouted_payments",
        "curated_shape",
        "shape",
        "user_id",
        landing_zone=landing_rows,
    )
    assert actual == [("graph", "keyvalue", "u")]


def test_duplicate_charges_use_one_minute_window_and_ignore_replayed_rows(run):
    rows = history(
        *(("u", "m", 5.0, at(seconds)) for seconds in (0, 0, 60, 120 + TICK))
    )
    actual = run("duplicate_charges", "raw_ref_id", "gap_seconds", tx_history=rows * 2)
    assert actual == [("001", 0), ("002", 60)]


def test_card_probes_are_counted_in_30_minutes_before_large_payment(run):
    small_payments = [
        (2.0, -TICK),
        (2.0, 0),
        (0.01, 1),
        (1.0, 2),
        (0.0, 3),
        (2.01, 4),
        (1.0, 1800),
    ]
    rows = history(
        *(
            ("u", "m", amount, at(s))
            for amount, s in [*small_payments, (100.0, 1800), (99.99, 1800)]
        )
    )
    assert run("card_probing", "probe_count", "first_probe_at", tx_history=rows) == [
        (3, at())
    ]


def test_ip_handover_requires_different_customer_within_five_minutes(run):
    visits = [("a", "", 0), ("b", "", 300), ("b", "d", 301), ("c", "d", 301)]
    visits.append(("a", "d", 601 + TICK))
    accesses = [
        (n, customer_id, "ip", device, at(s))
        for n, (customer_id, device, s) in enumerate(visits)
    ]
    actual = run(
        "shared_ip_handovers", "access_id", "same_device", account_accesses=accesses
    )
    assert actual == [(1, False), (3, True)]


def test_detects_gaps_between_ingested_offsets(run):
    landing_rows = [
        ("t", None, at(), 0, offset, at()) for offset in (3, 3, 4, 6, 2**33)
    ]
    retained_messages = [
        ("t", *partition_offset, None, None, at(), 0)
        for partition_offset in ((0, 6), (0, 7), (1, 5))
    ]
    assert run(
        "landing_offset_gaps",
        landing_zone=landing_rows,
        topic_messages=retained_messages,
    ) == [
        ("t", 0, 5, 5, 1, 0),
        ("t", 0, 7, 2**33 - 1, 2**33 - 7, 1),
    ]


def test_order_matches_nearest_payment_within_ten_minutes_with_lowest_id_tiebreak(run):
    rows = history(
        *(("c", "m", 5.0, at(s)) for s in (-600 - TICK, 600, -600, 600 + TICK))
    )
    documents = orders(("c", 5.0, [], at()), ("d", 5.0, [], at()))
    actual = run("order_payment_match", tx_history=rows, order_documents=documents)
    assert actual == [("c", 2, "001", 600), ("d", 0, None, None)]
