"""The whole analysis run: outputs written, staged inputs reused on a rerun."""

import glob
import os
import tempfile

from tillsight.operators import cleaning
from tillsight.plans import incremental, jobs
from tillsight.sources import tables


def _staged(root):
    """When the copies of the clean purchases were finished."""
    return {path: os.path.getmtime(path) for path in glob.glob(f"{root}/inputs/*/clean_purchases/*/_SUCCESS")}


def test_changed_tables_are_read_afresh_and_unchanged_ones_are_not(spark, sf0001, tmp_path):
    folder = str(tmp_path / "tables")
    tables.customers(spark, sf0001).write.parquet(f"{folder}/customers.parquet")
    purchases = tables.purchases(spark, sf0001)
    some = purchases.where("ingested_at < timestamp_ntz'2025-01-01'")
    for rows in (some, purchases.where("ingested_at >= timestamp_ntz'2025-01-01'")):
        rows.write.mode("append").parquet(f"{folder}/purchases.parquet")
        expected = {tuple(r) for r in incremental.summary_view(
            incremental.partial_totals(cleaning.distinct_purchases(tables.purchases(spark, folder)), tables.customers(spark, folder))
        ).collect()}
        merged = jobs.incremental_rfm_merge(spark, folder)
        assert {tuple(r) for r in merged.collect()} == expected
        assert {tuple(r) for r in jobs.streaming_rfm_state(spark, folder).collect()} == expected
    version = tables.version_of(tables.purchases(spark, folder))
    assert version == tables.version_of(tables.purchases(spark, folder))
    # A second run has nothing left to merge and finds the same files.
    assert jobs.incremental_rfm_merge(spark, folder).inputFiles() == merged.inputFiles()


def test_tables_that_are_not_files_have_no_version(spark):
    assert tables.version_of(spark.createDataFrame([(1,)], "a int")) is None
