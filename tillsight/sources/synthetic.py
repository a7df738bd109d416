"""Seeded synthetic customers and purchases, the same on any cluster layout.

``rand(seed)`` depends on how rows fall into partitions, so every random
draw here is derived from a 64-bit hash of (seed, the customer row, the
purchase number, a column tag), turned into a uniform in (0, 1), then pushed
through an inverse distribution function.  The same input and seed give the
same rows whatever the partitioning.

Distributions (per eligible customer row):

* number of purchases ~ Poisson(5), possibly 0;
* each purchase time = the customer's ``first_purchase`` + Exponential(mean
  30) days, drawn independently per purchase (offsets, not gaps), kept to
  the microsecond;
* amount ~ LogNormal(ln base, 0.5) rounded to cents, base 50 / 100 / 200 for
  income segment Low / Medium / High;
* category from the shares below.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Mean number of purchases per eligible customer.
MEAN_PURCHASES = 5.0
# Mean days between signup and each purchase.
MEAN_OFFSET_DAYS = 30.0
# Log-normal spread of basket values.
AMOUNT_SIGMA = 0.5
# Median basket value per income segment (only these three segments buy).
BASE_AMOUNT = {"Low": 50.0, "Medium": 100.0, "High": 200.0}
# Basket categories and their shares.
CATEGORY_SHARES = [
    ("Electronics", 0.2),
    ("Clothing", 0.3),
    ("Food", 0.25),
    ("Home", 0.15),
    ("Other", 0.1),
]
# Income segment shares and gender shares of generated customers.
INCOME_SHARES = [("Low", 0.3), ("Medium", 0.5), ("High", 0.2)]
GENDER_SHARES = [("M", 0.5), ("F", 0.5)]

_TWO53 = float(2**53)


def uniform(seed: int, *keys: Column | str, tag: str) -> Column:
    """A uniform draw in (0, 1) fixed by the seed, the keys and the tag."""
    cols = [F.lit(seed), F.lit(tag)] + [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(*cols)
    bits = F.shiftrightunsigned(h, 11)  # 53 random bits, non-negative
    return (bits.cast("double") + F.lit(0.5)) / F.lit(_TWO53)


def _poisson_cdf(mean: float) -> list[float]:
    """All values of the distribution function up to where it reaches 1 in double precision."""
    cdf, k, total = [], 0, 0.0
    while k <= mean or cdf[-1] < total:
        cdf.append(total)
        total += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        k += 1
    return cdf[1:]


def poisson_draw(u: Column, mean: float) -> Column:
    """Inverse CDF of Poisson(mean): the number of CDF values below ``u``."""
    cdf = F.array(*[F.lit(c) for c in _poisson_cdf(mean)])
    return F.size(F.filter(cdf, lambda c: c < u))


def categorical_draw(u: Column, shares) -> Column:
    expr = None
    cum = 0.0
    for name, share in shares[:-1]:
        cum += share
        expr = F.when(u < F.lit(cum), F.lit(name)) if expr is None else expr.when(u < F.lit(cum), F.lit(name))
    return expr.otherwise(F.lit(shares[-1][0]))


def standard_normal(u1: Column, u2: Column) -> Column:
    """Box-Muller transform of two independent uniforms."""
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def generate_transactions(customers: DataFrame, seed: int = 42) -> DataFrame:
    """Expand customer rows into seeded purchases ``(customer_id, transaction_date, amount, category)``.

    Only rows whose income segment is exactly Low, Medium or High buy.  Equal
    customer rows are numbered, and each draws its own purchases.  The expansion
    is an ``explode`` per customer row, so the output grows linearly with the
    customer table.
    """
    key = [F.col(c) for c in customers.columns]
    base = F.element_at(
        F.create_map(*[x for k, v in BASE_AMOUNT.items() for x in (F.lit(k), F.lit(v))]),
        F.col("income_segment"),
    )
    copies = customers.filter(F.col("income_segment").isin(*BASE_AMOUNT)).groupBy(*key).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    eligible = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(
        *key,
        F.xxhash64(*key, "_copy").alias("_row"),
        base.alias("_base"),
    )
    counted = eligible.withColumn(
        "_n", poisson_draw(uniform(seed, "_row", tag="count"), MEAN_PURCHASES)
    ).filter(F.col("_n") > 0)
    expanded = counted.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    offset_days = -F.lit(MEAN_OFFSET_DAYS) * F.log(F.lit(1.0) - uniform(seed, "_row", "_i", tag="offset"))
    offset_micros = F.round(offset_days * F.lit(86_400_000_000.0)).cast("long")
    z = standard_normal(uniform(seed, "_row", "_i", tag="amount1"), uniform(seed, "_row", "_i", tag="amount2"))
    amount = F.round(F.col("_base") * F.exp(F.lit(AMOUNT_SIGMA) * z), 2)
    category = categorical_draw(uniform(seed, "_row", "_i", tag="category"), CATEGORY_SHARES)
    return expanded.select(
        "customer_id",
        F.timestamp_add("MICROSECOND", offset_micros, F.col("first_purchase")).alias("transaction_date"),
        amount.alias("amount"),
        category.alias("category"),
    )


def generate_customers(
    spark: SparkSession,
    n: int,
    seed: int = 42,
    start: str = "2023-01-01",
    span_days: int = 1000,
) -> DataFrame:
    """A seeded customer table of any size: ids 0..n-1.

    Signup is ``start`` + (id mod span_days) days + a uniform 0-29 days, so
    dates stay within a fixed window however many customers are made; age
    is Normal(45, 15) rounded and clipped to 18-90.
    """
    ids = spark.range(n).withColumnRenamed("id", "customer_id")
    days = (F.col("customer_id") % F.lit(span_days)).cast("int") + F.floor(
        uniform(seed, "customer_id", tag="signup") * F.lit(30)
    ).cast("int")
    age = F.least(
        F.lit(90.0),
        F.greatest(
            F.lit(18.0),
            F.round(
                F.lit(45.0)
                + F.lit(15.0)
                * standard_normal(uniform(seed, "customer_id", tag="age1"), uniform(seed, "customer_id", tag="age2"))
            ),
        ),
    )
    return ids.select(
        "customer_id",
        F.to_timestamp_ntz(F.date_add(F.lit(start).cast("date"), days).cast("string")).alias("first_purchase"),
        age.alias("age"),
        categorical_draw(uniform(seed, "customer_id", tag="gender"), GENDER_SHARES).alias("gender"),
        categorical_draw(uniform(seed, "customer_id", tag="income"), INCOME_SHARES).alias("income_segment"),
    )
