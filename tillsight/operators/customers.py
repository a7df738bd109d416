"""The customer master: one record per id, profiles and demographics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTRIBUTES = ("age", "gender", "income_segment")


def _chosen_record():
    """A deterministic pick among an id's records: most known attributes, then latest signup."""
    known = sum(F.col(a).isNotNull().cast("int") for a in ATTRIBUTES)
    key = F.struct(known.alias("k"), F.col("first_purchase").alias("f"),
                   F.col("age").alias("a"), F.col("gender").alias("g"),
                   F.col("income_segment").alias("i"))
    return F.max_by(F.struct(*[F.col(a) for a in ATTRIBUTES]), key)


def customer_dedup(customers: DataFrame) -> DataFrame:
    """One record per customer id.

    ``first_purchase`` is the earliest among the id's records.  Attributes
    shared by all records are kept; when records disagree, the attributes of
    one record are taken: the one with the most known attributes, then the
    latest signup.  ``records`` counts the id's records.
    """
    per = customers.groupBy("customer_id").agg(
        F.min("first_purchase").alias("first_purchase"),
        _chosen_record().alias("_r"),
        F.count(F.lit(1)).alias("records"),
    )
    return per.select(
        "customer_id",
        "first_purchase",
        "_r.age",
        "_r.gender",
        "_r.income_segment",
        "records",
    )


def agreed_attributes(customers: DataFrame) -> DataFrame:
    """Per id, each attribute's value when all the id's records agree, else null."""
    aggs = []
    for a in ("age", "income_segment"):
        c = F.col(a)
        agree = (F.min(c) == F.max(c)) & (F.count(c) == F.count(F.lit(1)))
        aggs.append(F.when(agree, F.min(c)).alias(a))
    return customers.groupBy("customer_id").agg(*aggs)


def customer_profile(customers: DataFrame, rfm: DataFrame) -> DataFrame:
    """One row per known customer id: recorded attributes beside purchase metrics.

    Customers without clean purchases get frequency 0, monetary_sum 0 and
    nulls elsewhere.  Both sides have one row per id, so the join is a plain
    key join at customer grain.
    """
    dedup = customer_dedup(customers)
    joined = dedup.join(rfm, on="customer_id", how="left")
    return joined.select(
        "customer_id",
        F.col("first_purchase").alias("recorded_first_purchase"),
        "age",
        "gender",
        "income_segment",
        "recency",
        F.coalesce("frequency", F.lit(0)).cast("long").alias("frequency"),
        F.coalesce("monetary_sum", F.lit(0.0)).alias("monetary_sum"),
        "monetary_avg",
        "T",
    )


def segment_demographics(segmented: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers and mean known age per (RFM segment, recorded income segment).

    A customer's income segment and age are those of its records when all
    agree, else null; text is taken as stored.
    """
    attrs = agreed_attributes(customers)
    joined = segmented.select("customer_id", "Customer_Segment").join(
        attrs, on="customer_id", how="left"
    )
    return joined.groupBy("Customer_Segment", "income_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("age").alias("mean_age"),
    )
