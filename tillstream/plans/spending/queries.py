"""Reports, approximate aggregates and graph queries over user-to-merchant payments."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import (
    communities,
    merchants,
    rings,
    similarity,
    sketches,
    spending,
)
from tillstream.plans.inputs import links, payments, prepare_workspace
from tillstream.sources.dataset import load
from tillstream.sources.tables import read_table, replace_snapshot


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payments, users and spend by day and shape, with all subtotals."""
    return spending.spend_rollup(payments(spark, data_dir))


def top_merchants_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's ten busiest merchants."""
    return merchants.top_merchants_daily(payments(spark, data_dir))


def merchant_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelled merchant names to their most frequent spelling."""
    return merchants.merchant_name_variants(payments(spark, data_dir))


def transaction_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the history into one weighted edge per user-merchant pair."""
    return spending.payment_edges(payments(spark, data_dir))


def similar_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of accounts with highly similar merchant sets."""
    return similarity.similar_spenders(transaction_graph_edges(spark, data_dir))


def merchant_risk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchants by the traffic that reaches them from high-risk accounts."""
    return rings.merchant_risk_rank(
        transaction_graph_edges(spark, data_dir),
        load(spark, data_dir, "account_holders"),
    )


def spending_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of users and merchants from payments and shared identifiers."""
    edges_df = transaction_graph_edges(spark, data_dir)
    return communities.detect_spending_communities(edges_df, links(spark, data_dir))


def approx_merchant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily distinct-user sketches per merchant and merge them to estimate longer periods."""
    sketch_path = f"{prepare_workspace(spark)}/daily_reach"
    replace_snapshot(sketches.daily_reach(payments(spark, data_dir)), sketch_path)
    return sketches.merchant_reach(
        read_table(spark, sketch_path, sketches.DAILY_REACH_SCHEMA)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each merchant's median and upper percentiles for use as review thresholds."""
    return sketches.amount_quantiles(payments(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and merchants that appear in at least 1% of history rows, in a single pass."""
    return sketches.find_heavy_hitters(load(spark, data_dir, "tx_history"))
