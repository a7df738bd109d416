"""Cleaning the landing table of purchases.

Clean purchases are the purchase rows with NaN amounts read as null, rows
equal in every column kept once, and only rows whose customer id is in the
customer table.  The customer table may repeat an id; a semi-join never
multiplies rows, so it is not deduplicated first.

Scale notes.  ``dropDuplicates()`` hashes on every column, so the walk-in
account (a tenth or more of all rows) spreads over all reducers.  Where rows are
returned, the semi-join is left to adaptive execution, which splits the walk-in
account's partition.  That split is not possible when a grouping by customer
follows, so the per-customer operators take ``customers`` as an argument: they
group the distinct purchases first, combining map-side, and look up the few
remaining rows per customer with ``known_customer_rows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.money import nan_to_null


def with_nan_amounts_as_null(purchases: DataFrame) -> DataFrame:
    """Read NaN amounts as null, keeping the column order."""
    return purchases.withColumn("amount", nan_to_null("amount"))


def dedup_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns.

    Nulls equal nulls and NaN equals NaN (Spark normalises both in grouping
    keys); text is compared exactly.
    """
    return df.dropDuplicates()


def known_customer_rows(rows: DataFrame, customers: DataFrame | None) -> DataFrame:
    """Rows whose ``customer_id`` equals some ``customers.customer_id``; all rows without a table.

    Null ids never match.  A repeated id in ``customers`` does not multiply
    rows, and repeated rows stay repeated.
    """
    if customers is None:
        return rows
    ids = customers.select("customer_id")
    return rows.join(ids, on="customer_id", how="left_semi").select(*rows.columns)


def orphan_rows(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows with a non-null ``customer_id`` that is not in ``customers``."""
    ids = customers.select("customer_id")
    return (
        rows.filter(F.col("customer_id").isNotNull())
        .join(ids, on="customer_id", how="left_anti")
        .select(*rows.columns)
    )


def order_by_time(rows: DataFrame) -> DataFrame:
    """Rows ordered by ``transaction_date`` ascending, null dates last.

    Rows with equal times may come in any order.  The extra sort keys only
    break ties so that range partitioning can split a heavily repeated time
    (about a tenth of purchases fall exactly at midnight) over several tasks.
    """
    tie_breakers = [
        F.col(c).asc_nulls_last()
        for c in rows.columns
        if c != "transaction_date"
    ]
    return rows.orderBy(F.col("transaction_date").asc_nulls_last(), *tie_breakers)


def distinct_purchases(purchases: DataFrame) -> DataFrame:
    """NaN amounts as null and exact repeats kept once; customers are not looked up yet."""
    return dedup_rows(with_nan_amounts_as_null(purchases))


def clean_purchases(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """NaN amounts as null, exact repeats kept once, unknown customers dropped."""
    return known_customer_rows(distinct_purchases(purchases), customers)


def preprocess(purchases: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean purchases ordered by time, with the customer table handed on unchanged."""
    return order_by_time(clean_purchases(purchases, customers)), customers
