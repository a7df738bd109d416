"""tillsight: customer purchase analytics as Spark DataFrame jobs.

From a landing table of purchases and a customer master table the package
cleans the data, computes recency / frequency / monetary (RFM) metrics,
scores and segments customers, fits the BG/NBD purchase-count model and the
Gamma-Gamma spend model with distributed likelihood sums, values customers by
discounted expected revenue (CLV), and produces cohort, distribution and
report tables.  Every step is a ``DataFrame -> DataFrame`` function built from
Spark's own expressions so that Catalyst plans it and the work scales with the
cluster.

Layout:

* ``tillsight.sources``   -- reading tables, CSV drops, CSV exports, synthetic data
* ``tillsight.functions`` -- column expressions (time, money, special functions, models)
* ``tillsight.operators`` -- DataFrame operators (cleaning, RFM, cohorts, models, reports)
* ``tillsight.plans``     -- whole jobs that read a folder of tables and return a result
* ``tillsight.streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
