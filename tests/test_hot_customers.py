"""Per-customer jobs group purchases before they look customers up, and CSV fields may be long."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from tillsight.plans import jobs
from tillsight.sources import synthetic

PER_CUSTOMER = ["rfm_metrics", "cohort_active_customers", "top_spenders_by_month", "repeat_rate_by_cohort"]


@pytest.mark.parametrize("name", PER_CUSTOMER)
def test_purchases_are_grouped_before_they_are_shuffled_by_customer(spark, data_root, name):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
        plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = [i for i, line in enumerate(plan) if re.search(r"Exchange hashpartitioning\(customer_id#\d+L?,", line)]
    assert shuffles
    for i in shuffles:
        below = " ".join(plan[i + 1 : i + 4])
        assert "partial_" in below or "customers.parquet" in " ".join(plan[i + 1 : i + 6]) or "functions=[]" in below


def lines_of(spark, *lines):
    rows = [("batch/transactions_01.csv", i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_number bigint, line string")


def test_equal_customer_rows_draw_different_purchases(spark):
    customers = spark.sql(
        "SELECT id DIV 2 AS customer_id, timestamp_ntz'2024-01-01' AS first_purchase, 40D AS age, 'F' AS gender, "
        "'High' AS income_segment FROM range(400)"
    )
    purchases = synthetic.generate_transactions(customers)
    assert purchases.count() == purchases.distinct().count() > 1500
    assert purchases.agg(F.countDistinct("customer_id")).first()[0] > 195
