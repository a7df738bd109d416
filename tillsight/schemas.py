"""Declared schemas of the input and output tables."""

from pyspark.sql import types as T

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_purchase", T.TimestampNTZType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("gender", T.StringType()),
        T.StructField("income_segment", T.StringType()),
    ]
)

# Purchases as they land: the four business columns plus the arrival time.
PURCHASES = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("transaction_date", T.TimestampNTZType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

# Purchases as the shop system exports them (no arrival time).
TRANSACTIONS = T.StructType(PURCHASES.fields[:4])

CSV_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Fitted model parameters: alpha in days, v in currency units.
MODEL_FITS = T.StructType(
    [
        T.StructField("fit_id", T.LongType()),
        T.StructField("fitted_at", T.TimestampNTZType()),
        T.StructField("penalizer_coef", T.DoubleType()),
        *[T.StructField(name, T.DoubleType()) for name in ("r", "alpha", "a", "b", "p", "q", "v")],
        T.StructField("note", T.StringType()),
    ]
)

RFM = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("recency", T.LongType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary_sum", T.DoubleType()),
        T.StructField("monetary_avg", T.DoubleType()),
        T.StructField("T", T.LongType()),
    ]
)

SCORES = T.StructType(
    [
        T.StructField("R_score", T.IntegerType()),
        T.StructField("F_score", T.IntegerType()),
        T.StructField("M_score", T.IntegerType()),
        T.StructField("RFM_Score", T.StringType()),
    ]
)

# The 14-column per-customer results table.
RESULTS = T.StructType(
    RFM.fields
    + SCORES.fields
    + [
        T.StructField("Customer_Segment", T.StringType()),
        T.StructField("predicted_transactions", T.DoubleType()),
        T.StructField("clv", T.DoubleType()),
        T.StructField("clv_segment", T.StringType()),
    ]
)

RFM_COLUMNS = [f.name for f in RFM.fields]
SEGMENT_COLUMNS = RFM_COLUMNS + [f.name for f in SCORES.fields] + ["Customer_Segment"]
RESULT_COLUMNS = [f.name for f in RESULTS.fields]
PURCHASE_COLUMNS = [f.name for f in PURCHASES.fields]
TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS.fields]
CUSTOMER_COLUMNS = [f.name for f in CUSTOMERS.fields]
