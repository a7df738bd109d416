"""Refunds are added up once for each purchase; those without a purchase are set aside."""

import datetime as dt

from pyspark.sql import functions as F

from tillsight.operators import refunds
from tillsight.sources import tables

DAY = dt.datetime(2024, 5, 1, 10)


def receipts(spark):
    nan = float("nan")
    rows = [
        (1, None, 10, DAY, 20.005, "Food"), (1, None, 10, DAY, 20.005, "Food"), (2, None, None, DAY, None, None),
        (3, None, 11, DAY, nan, "Home"), (4, None, 12, DAY, 0.0, "Food"), (5, 1, 10, DAY, -5.10, "Food"),
        (6, 1, 99, DAY, -0.2, None), (6, 1, 99, DAY, -0.2, None), (7, 1, 10, DAY, None, "Food"), (8, 2, None, DAY, -3.0, "Food"),
        (9, 77, 10, DAY, -1.0, "Food"), (10, 5, 10, DAY, -1.5, "Food"), (11, 11, 10, DAY, -1.0, "Food"),
    ] + [(100 + i, 4, i, DAY, -0.1, "Food") for i in range(50)]
    return spark.createDataFrame(
        rows, "receipt_id long, refund_of long, customer_id long, transaction_date timestamp_ntz, amount double, category string"
    )


def test_net_revenue_of_each_purchase(spark):
    rows = refunds.net_purchase_revenue(receipts(spark)).orderBy("receipt_id").collect()
    assert [(r.receipt_id, r.gross, r.refunds, r.refunded, r.net) for r in rows] == [
        (1, 20.01, 3, -5.3, 14.71), (2, None, 1, -3.0, None), (3, None, 0, 0.0, None), (4, 0.0, 50, -5.0, -5.0),
    ]


def test_refunds_of_missing_receipts_and_of_refunds_are_unmatched(spark):
    rows = refunds.unmatched_refunds(receipts(spark)).collect()
    assert sorted(r.receipt_id for r in rows) == [9, 10, 11]


def test_every_refund_is_counted_once_or_set_aside(spark, sf0001):
    table = tables.receipts(spark, sf0001)
    matched = refunds.net_purchase_revenue(table).agg(F.sum("refunds")).first()[0]
    aside = refunds.unmatched_refunds(table).count()
    assert aside > 0
    assert matched + aside == table.where("refund_of is not null").select("receipt_id").distinct().count()
