"""Jobs that read a folder of tables and return one result DataFrame.

Each public function takes ``(spark, tables_dir)``, where the folder holds
``purchases.parquet``, ``customers.parquet`` and, for the valuation jobs,
``model_fits.parquet`` (``csv_lines.parquet`` for the CSV loader, ``receipts.parquet``
for refunds).  Settings of an analysis are further arguments.  Their defaults
follow the analysis settings: as-of instant one day after the latest clean
purchase, stored fit 7301, a 360-day horizon, 12 months and a monthly
discount rate of 0.01.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import (
    activity,
    cleaning,
    cohorts,
    customers as customer_ops,
    distributions,
    fitting,
    quality,
    refunds,
    reports,
    rfm,
    valuation,
)
from tillsight.operators.distributions import auto_histogram, box_stats
from tillsight.plans.scoring import score_segmented
from tillsight.schemas import CUSTOMERS, RESULTS, TRANSACTIONS
from tillsight.session import job_folder, kept_folder
from tillsight.sources import csv_files, tables
from tillsight.sources.tables import write_table


def load_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The purchase landing table and the customer master table."""
    return tables.purchases(spark, tables_dir), tables.customers(spark, tables_dir)


def clean_purchases_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    purchases, customers = load_inputs(spark, tables_dir)
    return cleaning.clean_purchases(purchases, customers)


def purchases_and_customers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Distinct purchases, and the customer table that per-customer operators look customers up in."""
    purchases, customers = load_inputs(spark, tables_dir)
    return cleaning.distinct_purchases(purchases), customers


def rfm_of(spark: SparkSession, tables_dir: str, as_of=None, persist: bool = True) -> DataFrame:
    """RFM metrics at customer grain, kept for reuse by the edge and scoring passes."""
    purchases, customers = purchases_and_customers(spark, tables_dir)
    out = rfm.rfm_metrics(purchases, as_of, customers)
    return out.persist(StorageLevel.MEMORY_AND_DISK) if persist else out


def segments_of(spark: SparkSession, tables_dir: str, as_of=None, scoring: str = rfm.QUARTILE) -> DataFrame:
    """The 11-column segmented customers, kept for reuse."""
    seg = rfm.segment_customers(rfm_of(spark, tables_dir, as_of), scoring)
    return seg.persist(StorageLevel.MEMORY_AND_DISK)


# ------------------------------------------------------------ cleaning


def dedup_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase rows with exact repeats (all five columns) kept once."""
    return cleaning.dedup_rows(tables.purchases(spark, tables_dir))


def sort_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All purchase rows ordered by purchase time, null times last."""
    return cleaning.order_by_time(tables.purchases(spark, tables_dir))


def known_customer_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase rows whose customer is in the customer table."""
    purchases, customers = load_inputs(spark, tables_dir)
    return cleaning.known_customer_rows(purchases, customers)


def preprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean purchases (NaN as null, repeats once, known customers) ordered by time."""
    purchases, customers = load_inputs(spark, tables_dir)
    ordered, _customers = cleaning.preprocess(purchases, customers)
    return ordered


# ------------------------------------------------------------ RFM


def analysis_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the default as-of instant, one day after the latest clean purchase."""
    return rfm.analysis_date(clean_purchases_of(spark, tables_dir))


def rfm_metrics(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per customer recency, frequency, spend and T as of an instant."""
    purchases, customers = purchases_and_customers(spark, tables_dir)
    return rfm.rfm_metrics(purchases, as_of, customers)


def customer_age(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per customer the first purchase time and T in whole days."""
    purchases, customers = purchases_and_customers(spark, tables_dir)
    return rfm.customer_age(purchases, as_of, customers)


def rfm_quartile_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM rows with exact quartile scores and the three-digit code."""
    return rfm.rfm_quartile_scores(rfm_of(spark, tables_dir))


def approx_rfm_quartile_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``rfm_quartile_scores`` with sketch quartile edges (rank error 0.001 n)."""
    return rfm.rfm_quartile_scores(rfm_of(spark, tables_dir), approximate=True)


def rfm_fixed_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM rows scored by the fixed right-closed break points."""
    return rfm.rfm_fixed_scores(rfm_metrics(spark, tables_dir))


def rfm_segments(spark: SparkSession, tables_dir: str, as_of=None, scoring: str = rfm.QUARTILE) -> DataFrame:
    """Which segment is each customer in: scores (``quartile`` or ``fixed``) and rule-based segments."""
    return segments_of(spark, tables_dir, as_of, scoring)


def orphan_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: purchase rows whose non-null customer id is missing from the customer table.

    The rows are written to a quarantine table and returned from it.
    """
    purchases, customers = load_inputs(spark, tables_dir)
    return write_table(cleaning.orphan_rows(purchases, customers), "quarantine-orphan-purchases")


# ------------------------------------------------------------ RFM reports


def segment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per segment, largest first."""
    return reports.segment_counts(segments_of(spark, tables_dir))


def segment_characteristics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment mean recency, frequency and mean spend, two decimals."""
    return reports.segment_characteristics(segments_of(spark, tables_dir))


def rfm_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Automatically binned histograms of recency, frequency and mean spend."""
    return distributions.auto_histograms(
        rfm_of(spark, tables_dir), ["recency", "frequency", "monetary_avg"]
    )


def rfm_score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per RFM score combination."""
    return reports.rfm_score_distribution(rfm_quartile_scores(spark, tables_dir))


def purchase_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by number of purchases."""
    return reports.purchase_count_distribution(rfm_metrics(spark, tables_dir))


def revenue_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of revenue from each tenth of customers, biggest spenders first."""
    return reports.revenue_concentration(rfm_of(spark, tables_dir))


def segment_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and mean age per RFM segment and recorded income segment."""
    return customer_ops.segment_demographics(
        segments_of(spark, tables_dir), tables.customers(spark, tables_dir)
    )


# ------------------------------------------------------------ cohorts


def cohort_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dated clean purchase with its customer's cohort month and its own month."""
    purchases, customers = purchases_and_customers(spark, tables_dir)
    return cohorts.cohort_assignment(purchases, customers=customers)


def cohort_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active customers per cohort and month, with months since the cohort."""
    purchases, customers = purchases_and_customers(spark, tables_dir)
    return cohorts.cohort_active_customers(purchases, customers=customers)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each cohort still buying in each later month."""
    return cohorts.cohort_retention(cohort_active_customers(spark, tables_dir))


def cohort_retention_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort by months-since matrix of retention shares, one column per observed period."""
    return cohorts.cohort_retention_matrix(cohort_retention(spark, tables_dir))


def cohort_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, buyers and revenue per cohort and months since the cohort."""
    purchases, customers = purchases_and_customers(spark, tables_dir)
    return cohorts.cohort_revenue(purchases, customers=customers)


def repeat_rate_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each cohort's customers who bought more than once."""
    purchases, customers = purchases_and_customers(spark, tables_dir)
    return cohorts.repeat_rate_by_cohort(purchases, customers=customers)


# ------------------------------------------------------------ activity


def monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buying customers, purchases and revenue per calendar month."""
    purchases, customers = purchases_and_customers(spark, tables_dir)
    return activity.monthly_active_customers(purchases, customers=customers)


def approx_monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``monthly_active_customers`` with a HyperLogLog++ count of buyers (1% RSD)."""
    purchases, customers = purchases_and_customers(spark, tables_dir)
    return activity.monthly_active_customers(purchases, approximate=True, rsd=0.01, customers=customers)


def monthly_revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and revenue per month and category, with month totals."""
    return activity.monthly_revenue_by_category(clean_purchases_of(spark, tables_dir))


def top_spenders_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten biggest-spending customers of each month."""
    purchases, customers = purchases_and_customers(spark, tables_dir)
    return activity.top_spenders_by_month(purchases, customers=customers)


def interpurchase_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repeat customer: purchases, mean and longest gap between consecutive purchases."""
    return activity.interpurchase_gaps(clean_purchases_of(spark, tables_dir))


# ------------------------------------------------------------ data quality


def purchase_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of data-quality counts over the purchases table."""
    purchases, customers = load_inputs(spark, tables_dir)
    return quality.purchase_quality_report(purchases, customers)


def net_purchase_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase after its refunds; refunds that match no purchase are written to a table."""
    receipts = tables.receipts(spark, tables_dir)
    write_table(refunds.unmatched_refunds(receipts), "unmatched-refunds")
    return refunds.net_purchase_revenue(receipts)


def duplicate_purchase_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase rows occurring more than once, with their number of copies."""
    return quality.duplicate_purchase_groups(tables.purchases(spark, tables_dir))


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: rows, late rows and the worst delay."""
    return quality.late_arrivals_report(tables.purchases(spark, tables_dir))


def repeated_customer_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids recorded more than once and whether their records disagree."""
    return quality.repeated_customer_records(tables.customers(spark, tables_dir))


def customers_without_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known customers who never bought."""
    purchases, customers = load_inputs(spark, tables_dir)
    return quality.customers_without_purchases(purchases, customers)


def first_purchase_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded first purchase against the earliest observed purchase."""
    purchases, customers = load_inputs(spark, tables_dir)
    return quality.first_purchase_mismatch(cleaning.distinct_purchases(purchases), customers)


# ------------------------------------------------------------ customers


def customer_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per customer id, written as the deduplicated customer table."""
    dedup = customer_ops.customer_dedup(tables.customers(spark, tables_dir))
    return write_table(dedup, "customers-dedup")


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per known customer: recorded attributes with purchase metrics."""
    purchases, customers = load_inputs(spark, tables_dir)
    rfm_rows = rfm.rfm_metrics(cleaning.distinct_purchases(purchases), customers=customers)
    return customer_ops.customer_profile(customers, rfm_rows)


# ------------------------------------------------------------ models


def model_inputs_of(spark: SparkSession, tables_dir: str, inputs: str = valuation.PAPER) -> DataFrame:
    return valuation.with_model_inputs(rfm_of(spark, tables_dir), inputs)


def model_inputs(spark: SparkSession, tables_dir: str, inputs: str = valuation.PAPER) -> DataFrame:
    """Per customer inputs of both models with validity flags.

    How many customers fail each single check is written as a table.
    """
    out = valuation.model_inputs(rfm_of(spark, tables_dir), inputs)
    write_table(valuation.failed_checks(out), "model-input-checks")
    return out


def _one_row(spark: SparkSession, record: dict, schema: str) -> DataFrame:
    names = [c.strip().split(" ")[0] for c in schema.split(",")]
    return spark.createDataFrame([tuple(record[n] for n in names)], schema)


BGNBD_FIT_SCHEMA = (
    "r double, alpha double, a double, b double, mean_loglik double, customers long, "
    "converged boolean, at_bound boolean"
)
GAMMA_GAMMA_FIT_SCHEMA = (
    "p double, q double, v double, mean_loglik double, customers long, "
    "converged boolean, at_bound boolean"
)


def bgnbd_fit(spark: SparkSession, tables_dir: str, penalizer_coef: float = 0.0) -> DataFrame:
    """Fit BG/NBD by penalised maximum likelihood on valid customers."""
    inputs = model_inputs_of(spark, tables_dir)
    valuation.input_check_counts(inputs)
    return _one_row(spark, fitting.fit_bgnbd(inputs, penalizer_coef), BGNBD_FIT_SCHEMA)


def gamma_gamma_fit(spark: SparkSession, tables_dir: str, penalizer_coef: float = 0.0) -> DataFrame:
    """Fit Gamma-Gamma by penalised maximum likelihood on valid customers."""
    inputs = model_inputs_of(spark, tables_dir)
    valuation.input_check_counts(inputs)
    return _one_row(spark, fitting.fit_gamma_gamma(inputs, penalizer_coef), GAMMA_GAMMA_FIT_SCHEMA)


def bgnbd_log_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean BG/NBD log-likelihood of the valid customers at each stored fit."""
    return valuation.loglik_per_fit(
        model_inputs_of(spark, tables_dir), tables.model_fits(spark, tables_dir), "bgnbd"
    )


def gamma_gamma_log_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean Gamma-Gamma log-likelihood of the valid customers at each stored fit."""
    return valuation.loglik_per_fit(
        model_inputs_of(spark, tables_dir), tables.model_fits(spark, tables_dir), "gamma_gamma"
    )


def refresh_model_fits(
    spark: SparkSession, tables_dir: str, penalizer_coef: float = 0.0, fits_dir: str | None = None
) -> DataFrame:
    """Refit both models on the current purchases and store them as a new fit; returns all stored fits.

    ``fits_dir`` is the folder of the growing table, by default a new one; scoring jobs take
    it too.  Fits of ``model_fits`` that it lacks are stored first.  If a fit fails,
    nothing is stored.
    """
    from tillsight.plans import model_fits

    folder = fits_dir or job_folder(spark, "model-fits")
    inputs = model_inputs_of(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    valuation.input_check_counts(inputs)
    bg_fit, gg_fit = fitting.fit_models(inputs, penalizer_coef)
    model_fits.add_fit(tables.model_fits(spark, tables_dir), folder, bg_fit, gg_fit, penalizer_coef)
    inputs.unpersist()
    return model_fits.read_fits(spark, folder)


def forecast_backtest(
    spark: SparkSession, tables_dir: str, cutoff: str = "2025-01-01 00:00:00", end: str = "2026-01-01 00:00:00"
) -> DataFrame:
    """Fit both models on purchases before ``cutoff`` and compare their forecasts with what followed."""
    from tillsight.plans import backtest

    purchases, customers = purchases_and_customers(spark, tables_dir)
    return backtest.forecast_backtest(
        purchases, customers, dt.datetime.fromisoformat(cutoff), dt.datetime.fromisoformat(end)
    )


def _stored(spark: SparkSession, tables_dir: str, fit_id: int = valuation.DEFAULT_FIT_ID, fits_dir: str | None = None):
    """Parameters of a fit in ``fits_dir``, or in the table ``model_fits`` without one."""
    from tillsight.plans.model_fits import read_fits

    fits = read_fits(spark, fits_dir) if fits_dir else tables.model_fits(spark, tables_dir)
    return valuation.stored_params(fits, fit_id)


def predicted_transactions(
    spark: SparkSession, tables_dir: str, horizon_days: float = 360, fit_id: int = valuation.DEFAULT_FIT_ID, fits_dir: str | None = None
) -> DataFrame:
    """Expected purchases per customer over the coming days from a stored fit."""
    bg, _gg = _stored(spark, tables_dir, fit_id, fits_dir)
    return model_inputs_of(spark, tables_dir).select(
        "customer_id", valuation.predicted_transactions_col(bg, horizon_days).alias("predicted_transactions")
    )


def expected_order_value(
    spark: SparkSession, tables_dir: str, fit_id: int = valuation.DEFAULT_FIT_ID, fits_dir: str | None = None
) -> DataFrame:
    """Expected spend per purchase per customer from a stored fit."""
    _bg, gg = _stored(spark, tables_dir, fit_id, fits_dir)
    return model_inputs_of(spark, tables_dir).select(
        "customer_id", valuation.expected_order_value_col(gg).alias("expected_order_value")
    )


def discounted_clv(
    spark: SparkSession, tables_dir: str, months: int = 12, discount_rate: float = 0.01,
    fit_id: int = valuation.DEFAULT_FIT_ID, fits_dir: str | None = None,
) -> DataFrame:
    """Expected revenue over the coming months, discounted by a monthly rate, from a stored fit."""
    bg, gg = _stored(spark, tables_dir, fit_id, fits_dir)
    return model_inputs_of(spark, tables_dir).select(
        "customer_id", valuation.discounted_clv_col(bg, gg, months, discount_rate).alias("clv")
    )


def probability_alive(
    spark: SparkSession, tables_dir: str, fit_id: int = valuation.DEFAULT_FIT_ID, fits_dir: str | None = None
) -> DataFrame:
    """Probability that each customer is still an active buyer, from a stored fit."""
    bg, _gg = _stored(spark, tables_dir, fit_id, fits_dir)
    return model_inputs_of(spark, tables_dir).select(
        "customer_id", valuation.probability_alive_col(bg).alias("p_alive")
    )


# ------------------------------------------------------------ scored customers


def scored_of(spark: SparkSession, tables_dir: str, tiers: str = "exact") -> DataFrame:
    """Customers scored with the default settings, kept for reuse."""
    return score_customers(spark, tables_dir, tiers=tiers).persist(StorageLevel.MEMORY_AND_DISK)


def score_customers(
    spark: SparkSession,
    tables_dir: str,
    fit_id: int = valuation.DEFAULT_FIT_ID,
    fits_dir: str | None = None,
    as_of=None,
    scoring: str = rfm.QUARTILE,
    horizon_days: float = 360,
    months: int = 12,
    discount_rate: float = 0.01,
    tiers: str = "exact",
) -> DataFrame:
    """Segments, expected purchases, CLV and CLV tier per customer, from a stored fit.

    ``fits_dir`` is the table that ``refresh_model_fits`` keeps; by default the fit is looked up
    in ``model_fits``.
    """
    bg, gg = _stored(spark, tables_dir, fit_id, fits_dir)
    segmented = segments_of(spark, tables_dir, as_of, scoring)
    return score_segmented(segmented, bg, gg, horizon_days, months, discount_rate, tiers=tiers)


def scenario_comparison(spark: SparkSession, tables_dir: str, scenarios=None) -> DataFrame:
    """Segments, expected purchases and CLV under several settings, by default five common ones.

    ``scenarios`` is a list of ``tillsight.plans.scenarios.Scenario``.
    """
    from tillsight.plans.scenarios import DEFAULT_SCENARIOS, compare_scenarios

    purchases, customers = purchases_and_customers(spark, tables_dir)
    totals = rfm.customer_totals(purchases, customers)
    return compare_scenarios(totals, tables.model_fits(spark, tables_dir), scenarios or DEFAULT_SCENARIOS)


def clv_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's CLV and its quartile label."""
    return scored_of(spark, tables_dir).select("customer_id", "clv", "clv_segment")


def approx_clv_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CLV tiers from sketch quartile edges (rank error 0.001 n)."""
    return scored_of(spark, tables_dir, tiers="approx").select("customer_id", "clv", "clv_segment")


def clv_tier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per CLV tier: count, mean, min, max, sum, mean frequency and spend, share of CLV."""
    return reports.clv_tier_summary(scored_of(spark, tables_dir))


def clv_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer count and mean, median and total predicted CLV."""
    return reports.clv_overview(scored_of(spark, tables_dir))


def segment_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per RFM segment: CLV count, mean and sum, mean frequency and spend, two decimals."""
    return reports.segment_performance(scored_of(spark, tables_dir))


def clv_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Automatically binned histogram of predicted CLV."""
    return auto_histogram(scored_of(spark, tables_dir), "clv")


def clv_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per CLV tier: quartiles, whiskers and number of outliers."""
    return box_stats(scored_of(spark, tables_dir), "clv", "clv_segment")


def top_customers_by_clv(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest predicted CLV."""
    return reports.top_customers_by_clv(scored_of(spark, tables_dir), k)


def clv_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, mean and total CLV per first-purchase month."""
    purchases, _customers = purchases_and_customers(spark, tables_dir)
    return reports.clv_by_cohort(scored_of(spark, tables_dir), purchases)


def analysis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's figures as one long table, written as the report table."""
    return write_table(reports.analysis_report(scored_of(spark, tables_dir)), "analysis-report")


def export_results_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the 14-column results as a headed CSV folder and read it back."""
    path = job_folder(spark, "results-csv")
    csv_files.write_csv_folder(scored_of(spark, tables_dir), path)
    return csv_files.read_csv_folder(spark, path, RESULTS)


# ------------------------------------------------------------ CSV drops


def read_customers_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows parsed from the CSV drops; rejected lines are written to a quarantine table."""
    from tillsight.sources import csv_drops

    parsed = csv_drops.read_customer_drop(tables.csv_lines(spark, tables_dir))
    write_table(parsed.quarantine, "quarantine-customers-csv")
    return parsed.rows


def read_transactions_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction rows parsed from the CSV drops; rejected lines are written to a quarantine table."""
    from tillsight.sources import csv_drops

    parsed = csv_drops.read_transaction_drop(tables.csv_lines(spark, tables_dir))
    write_table(parsed.quarantine, "quarantine-transactions-csv")
    return parsed.rows


def load_and_preprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both CSV drops parsed with declared schemas, purchases cleaned against the customers."""
    from tillsight.plans.loading import load_and_preprocess as run

    ordered, _customers, _report = run(spark, tables.csv_lines(spark, tables_dir), job_folder(spark, "csv-load"))
    return ordered


def generate_transactions(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Seeded synthetic purchases expanded from the customer table."""
    from tillsight.sources import synthetic

    return synthetic.generate_transactions(tables.customers(spark, tables_dir), seed=seed)


def write_dataset_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write customers and purchases as headed CSV folders; return the purchases read back."""
    from tillsight.schemas import TRANSACTION_COLUMNS

    out = job_folder(spark, "dataset-csv")
    customers_path, purchases_path = f"{out}/customers", f"{out}/transactions"
    csv_files.write_csv_folder(tables.customers(spark, tables_dir), customers_path)
    csv_files.write_csv_folder(
        tables.purchases(spark, tables_dir).select(*TRANSACTION_COLUMNS), purchases_path
    )
    return csv_files.read_csv_folder(spark, purchases_path, TRANSACTIONS)


# ------------------------------------------------------------ history and incremental


def segment_counts_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per RFM segment as of the start of each month."""
    from tillsight.plans import history

    purchases, customers = purchases_and_customers(spark, tables_dir)
    return history.segment_counts_by_month(purchases, customers=customers)


def customer_segment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's segments as dated periods, written as the history table."""
    from tillsight.plans import history

    purchases, customers = purchases_and_customers(spark, tables_dir)
    return write_table(history.segment_periods(purchases, customers), "segment-history")


def segment_migration(
    spark: SparkSession, tables_dir: str, from_as_of: str = "2025-07-01 00:00:00", to_as_of: str = "2026-01-01 00:00:00"
) -> DataFrame:
    """Customers moving between segments from one instant to another."""
    from tillsight.plans import history

    purchases, customers = purchases_and_customers(spark, tables_dir)
    return history.segment_migration(purchases, from_as_of, to_as_of, customers)


def incremental_rfm_merge(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge every arrival day into a stored per-customer summary; return the stored table.

    A later run continues from the first unmerged day.  ``store_dir`` names the summary of a
    purchases table that grows; the default belongs to the table's present files.
    """
    from tillsight.plans import incremental

    purchases, customers = load_inputs(spark, tables_dir)
    store = incremental.summary_store(spark, store_dir or _kept(spark, "rfm-summary", purchases, customers))
    incremental.catch_up(store, purchases, customers)
    return incremental.summary_view(store.table())


def _kept(spark: SparkSession, name: str, *sources: DataFrame) -> str:
    """A folder that later runs over the same input files find again."""
    version = tables.version_of(*sources)
    return kept_folder(spark, f"{name}-{version}") if version else job_folder(spark, name)


def kmeans_rfm_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four k-means clusters (seed 42) on standardised RFM; centroids written in original units."""
    from tillsight.operators.clustering import kmeans_clusters

    assignments, centroids = kmeans_clusters(rfm_of(spark, tables_dir), k=4, seed=42)
    write_table(centroids, "kmeans-centroids")
    return assignments


# ------------------------------------------------------------ streaming


def _stream_of(spark: SparkSession, tables_dir: str):
    """The purchase stream replayed from the table in arrival order (four months per batch)."""
    from tillsight.streaming import arrivals

    purchases = tables.purchases(spark, tables_dir)
    return arrivals.read_arrivals(spark, arrivals.replay_landing(purchases, _kept(spark, "landing", purchases)), 4)


def _stream_folder(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where a stream over these tables keeps its progress and results, so that it can go on after a stop."""
    return _kept(spark, name, *load_inputs(spark, tables_dir))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def streaming_rfm_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live per-customer purchase summary kept from the purchase stream (late rows included)."""
    from tillsight.streaming import jobs as streams

    q, store = streams.rfm_state(
        spark, _stream_of(spark, tables_dir), tables.customers(spark, tables_dir), _stream_folder(spark, tables_dir, "stream-rfm")
    )
    _run(q)
    return streams.rfm_state_view(store)


def streaming_first_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's first purchase and first arrival, kept from the purchase stream."""
    from tillsight.streaming import jobs as streams

    q, store = streams.first_purchases(
        spark, _stream_of(spark, tables_dir), tables.customers(spark, tables_dir), _stream_folder(spark, tables_dir, "stream-firsts")
    )
    _run(q)
    return store.table()


def streaming_cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort-by-month active customers kept current from the purchase stream."""
    from tillsight.streaming import jobs as streams

    q, store = streams.cohort_activity(
        spark, _stream_of(spark, tables_dir), tables.customers(spark, tables_dir), _stream_folder(spark, tables_dir, "stream-cohorts")
    )
    _run(q)
    return streams.cohort_activity_view(store)


def streaming_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily purchases, buyers and revenue by purchase day from the purchase stream."""
    from tillsight.streaming import jobs as streams

    q, store = streams.daily_revenue(spark, _stream_of(spark, tables_dir), _stream_folder(spark, tables_dir, "stream-daily"))
    _run(q)
    return streams.daily_revenue_view(store)


def streaming_purchase_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows of the purchase stream; invalid rows go to a quarantine with their reason."""
    from tillsight.streaming import jobs as streams
    from tillsight.schemas import PURCHASES

    out = _stream_folder(spark, tables_dir, "stream-validation")
    q = streams.purchase_validation(spark, _stream_of(spark, tables_dir), tables.customers(spark, tables_dir), out)
    _run(q)
    return spark.read.parquet(f"{out}/valid").select(*[f.name for f in PURCHASES.fields])


def streaming_late_window_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue windows closed by a 3-day watermark; rows arriving after their window closed are dropped."""
    from tillsight.streaming import jobs as streams

    q, store = streams.late_window_revenue(spark, _stream_of(spark, tables_dir), _stream_folder(spark, tables_dir, "stream-windows"))
    _run(q)
    return streams.late_window_view(store)


def customer_analysis_run(
    spark: SparkSession, tables_dir: str, horizon_days: float = 360, months: int = 12, discount_rate: float = 0.01,
    penalizer_coef: float = 0.0,
) -> DataFrame:
    """The whole run with freshly fitted models; returns the 14-column results.

    A rerun on unchanged tables reuses the cleaned inputs.
    """
    from tillsight.plans.pipeline import customer_analysis

    purchases, customers = load_inputs(spark, tables_dir)
    run_root = kept_folder(spark, "analysis")
    return customer_analysis(
        spark, purchases, customers, run_root, horizon_days, months, discount_rate, penalizer_coef
    )["results"]


def segment_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per RFM segment: mean probability alive, expected purchases and revenue (360 days, fit 7301)."""
    bg, gg = _stored(spark, tables_dir)
    scored = scored_of(spark, tables_dir)
    inputs = valuation.with_model_inputs(scored).select(
        "Customer_Segment",
        valuation.probability_alive_col(bg).alias("p_alive"),
        "predicted_transactions",
        (F.col("predicted_transactions") * valuation.expected_order_value_col(gg)).alias("expected_revenue"),
    )
    return reports.segment_outlook(inputs)



def clv_by_acquisition_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, mean and total CLV (fit 7301) by the category of their first purchase."""
    purchases, _customers = purchases_and_customers(spark, tables_dir)
    return reports.clv_by_acquisition_category(scored_of(spark, tables_dir), purchases)
