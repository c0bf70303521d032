"""Test the physical plan properties that determine performance at scale."""

import contextlib
import io
import re
from types import SimpleNamespace

import pytest

from tillstream.operators.normalize import normalize_transactions
from tillstream.plans import inputs
from tillstream.plans.catalog import get_all_queries
from tillstream.schemas import HISTORY
from tillstream.session import shared_folder
from tillstream.sources.dataset import load
from tillstream.sources.tables import empty_table


def explain_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def test_normalization_parses_json_once_without_shuffle_or_python_udfs(spark, sample):
    plan = explain_plan(
        normalize_transactions(load(spark, str(sample), "landing_zone"))
    )
    assert plan.count("parseJson") == 1
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)


def test_payments_plan_deduplicates_before_shuffle_and_prunes_columns(spark, sample):
    plan = explain_plan(inputs.payments(spark, str(sample)).select("amount"))
    assert "row_number(), 1, Partial" in plan
    assert (
        "ReadSchema: struct<raw_ref_id:string,amount:double,structured_at:timestamp>"
        in plan
    )


def test_empty_table_is_optimized_out_of_joins_and_unions(spark, sample):
    history_df = load(spark, str(sample), "tx_history")
    empty_df = empty_table(spark, HISTORY)
    plan = explain_plan(
        empty_df.join(history_df, "raw_ref_id", "left_anti").union(history_df)
    )
    assert not re.search("Join|Union", plan)


def test_hub_rows_are_limited_before_shuffle(spark, sample):
    assert "row_number(), 21, Partial" in explain_plan(inputs.links(spark, str(sample)))


@pytest.mark.parametrize("name", ["latest_history", "next_batch"])
def test_top_n_queries_avoid_global_sort(spark, sample, name):
    plan = explain_plan(get_all_queries()[name](spark, str(sample)))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("name", ["audit_sample", "top_merchants_daily"])
def test_per_day_limits_apply_before_shuffle(spark, sample, name):
    assert "row_number(), 10, Partial" in explain_plan(
        get_all_queries()[name](spark, str(sample))
    )


def test_global_row_numbering_avoids_single_partition(spark, sample):
    assert "SinglePartition" not in explain_plan(
        get_all_queries()["ordinal_fingerprints"](spark, str(sample))
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
