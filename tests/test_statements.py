"""Test that each query with a reference SQL statement matches that statement's DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import write_dataset
from tests.support import assert_same_rows, get_expected_rows, collect_dicts
from tillstream.plans.catalog import get_all_queries
from tillstream.plans.statements import has_statement

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]
# These queries choose their execution strategy based on group size.
SIZE_AWARE_QUERIES = [
    "card_probing",
    "curate_legacy_to_csv",
    "curation_latency",
    "duplicate_charges",
    "hops_to_risky_account",
    "landing_offset_gaps",
    "linked_account_rings",
    "merchant_amount_outliers",
    "new_device_payments",
    "order_payment_match",
    "ordinal_fingerprints",
    "ring_core_numbers",
    "shared_ip_handovers",
    "similar_spenders",
    "transaction_last_access",
    "transaction_velocity",
]


@pytest.fixture(scope="module")
def folders(sample, awkward, tmp_path_factory):
    empty_data_dir = write_dataset(tmp_path_factory.mktemp("empty"))
    return {"sample": sample, "awkward": awkward, "empty": empty_data_dir}


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Return a completed future for each selected test case.

    Queries run concurrently because a single small query leaves most cores idle.
    """

    def run_query(name, data):
        return collect_dicts(QUERIES[name](spark, str(folders[data])))

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (case["name"], case["data"]): pool.submit(run_query, **case)
            for case in cases
        }


def assert_matches_sql(actual, data_dir, query_name):
    expected = get_expected_rows(data_dir, query_name)
    assert expected, "the dataset should exercise the query"
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(runs, folders, name, data):
    assert_matches_sql(runs[name, data].result(), folders[data], name)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(runs, name, data):
    expected = [(0, 0, 0, "nothing_new")] if name == "run_report" else []
    assert [tuple(row.values()) for row in runs[name, data].result()] == expected


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SIZE_AWARE_QUERIES)
def test_large_group_strategy_matches_reference_sql(spark, awkward, name):
    assert_matches_sql(collect_dicts(QUERIES[name](spark, str(awkward))), awkward, name)
