"""Each job with a SQL statement returns the same rows as that statement at sf0.01."""

import os

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tillsight import sql_specs
from tillsight.plans import jobs

ORDERED = {
    "sort_transactions": "transaction_date",
    "preprocess": "transaction_date",
    "load_and_preprocess": "transaction_date",
}
# Significant digits compared: the likelihoods sum log-gamma values computed
# by different series, which agree to about 1e-13 relative.
DIGITS = {"bgnbd_log_likelihood": 9, "gamma_gamma_log_likelihood": 9}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql_specs.names())
def test_job_matches_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    job = getattr(jobs, name)
    got = job(spark, tables_dir)
    expected = duckdb_rows(tables_dir, sql_specs.statement(name))
    assert_same_rows(got, expected, digits=DIGITS.get(name, 12), ordered_by=ORDERED.get(name))
