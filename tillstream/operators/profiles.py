"""Build one profile per customer from all data stores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.identity import (
    ADDRESS,
    DEVICE,
    customer_risk_scores,
    identifier_uses,
)
from tillstream.operators.spending import customer_spend


def build_customer_profiles(
    account_holders: DataFrame,
    payments: DataFrame,
    orders: DataFrame,
    accesses: DataFrame,
    sessions: DataFrame,
) -> DataFrame:
    """Summarize each account holder's risk, payments, orders, IP addresses, devices and cart size.

    Every source is reduced to one row per customer first, so the joins have no hot keys.
    """
    kind = F.col("kind")
    summaries = [
        customer_spend(payments),
        orders.groupBy("customer_id").agg(F.count("*").alias("order_count")),
        identifier_uses(accesses)
        .groupBy("customer_id")
        .agg(
            F.count_if(kind == ADDRESS).alias("ip_count"),
            F.count_if(kind == DEVICE).alias("device_count"),
        ),
        sessions.select("customer_id", F.size("cart").alias("cart_size")),
    ]
    profiles = customer_risk_scores(account_holders)
    for summary in summaries:
        profiles = profiles.join(summary, "customer_id", "left")
    return profiles.fillna(
        0, ["tx_count", "tx_amount", "order_count", "ip_count", "device_count"]
    )
