"""Net revenue of purchases after their refunds.

A receipt that names no other one is a purchase; any other receipt refunds the purchase
that it names.  Refunds are added up for each named receipt before they meet the
purchases, so a receipt with very many refunds (the one used when a customer has lost
theirs) costs a row per task and not a row per refund.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.money import decimal_to_double, nan_to_null, to_cents


def distinct_receipts(receipts: DataFrame) -> DataFrame:
    """One row per receipt number, with the amount in exact cents (NaN as null)."""
    return receipts.dropDuplicates(["receipt_id"]).withColumn("amount", to_cents(nan_to_null("amount")))


def net_purchase_revenue(receipts: DataFrame) -> DataFrame:
    """Every purchase with its amount, its refunds and what is left.

    ``gross`` is null where the till recorded no amount, and so is ``net``.  ``refunded`` is
    the sum of the refunds' amounts, normally negative, and 0 without any.
    """
    rows = distinct_receipts(receipts)
    refunds = (
        rows.filter(F.col("refund_of").isNotNull())
        .groupBy(F.col("refund_of").alias("receipt_id"))
        .agg(F.count(F.lit(1)).alias("refunds"), F.sum("amount").alias("refunded"))
    )
    refunded = F.coalesce("refunded", F.lit(0).cast("decimal(30,2)"))
    return (
        rows.filter(F.col("refund_of").isNull())
        .join(refunds, on="receipt_id", how="left")
        .select(
            "receipt_id",
            "customer_id",
            "transaction_date",
            decimal_to_double("amount").alias("gross"),
            F.coalesce("refunds", F.lit(0)).cast("long").alias("refunds"),
            decimal_to_double(refunded).alias("refunded"),
            decimal_to_double(F.col("amount") + refunded).alias("net"),
        )
    )


def unmatched_refunds(receipts: DataFrame) -> DataFrame:
    """Refunds that name no purchase: a receipt that is missing, or another refund."""
    rows = receipts.dropDuplicates(["receipt_id"])
    purchases = rows.filter(F.col("refund_of").isNull()).select(F.col("receipt_id").alias("refund_of"))
    refunds = rows.filter(F.col("refund_of").isNotNull())
    # Look up each named receipt once: only the few missing ones meet the refunds again.
    missing = refunds.select("refund_of").distinct().join(purchases, on="refund_of", how="left_anti")
    return refunds.join(missing, on="refund_of", how="left_semi").select(*receipts.columns)
