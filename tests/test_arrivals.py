"""The replayed purchase stream is written with the stronger compression."""

import datetime as dt
import glob

import pyarrow.parquet as pq

from tillsight.schemas import PURCHASES
from tillsight.streaming.arrivals import replay_landing


def test_replayed_arrivals_are_compressed_with_zstd(spark, tmp_path):
    start = dt.datetime(2024, 1, 1)
    rows = [(i, start, 2.5, "Books", start + dt.timedelta(days=20 * i)) for i in range(6)]
    source = replay_landing(spark.createDataFrame(rows, PURCHASES), str(tmp_path / "landing"))
    files = glob.glob(f"{source}/*.parquet")
    assert len(files) == 4
    for file in files:
        group = pq.ParquetFile(file).metadata.row_group(0)
        assert {group.column(i).compression for i in range(group.num_columns)} == {"ZSTD"}
    assert spark.read.parquet(source).count() == len(rows)
