"""Several model settings worked out together give what each gives alone."""

from pyspark.sql import functions as F

from tillsight.functions import series_kernels


def test_settings_share_a_series_and_keep_their_values(spark):
    rows = [(0, 0, 40), (3, 200, 230), (12, 500, 501), (None, 3, 9)]
    inputs = spark.createDataFrame(rows, "x long, tx long, T long")
    model, settings = (0.8, 60.0, 0.9, 2.5), [(12, 0.01), (12, 0.02), (24, 0.01)]
    columns = [F.col(c) for c in ("x", "tx", "T")]
    together = inputs.select(series_kernels.values_by_setting_col(settings, 30.0, *model)(*columns).alias("v")).select("v.*").collect()
    for i, (months, rate) in enumerate(settings):
        alone = series_kernels.horizon_and_discounted_col(30 * months, months, rate, 30.0, *model)
        for row, one in zip(together, inputs.select(alone(*columns).alias("v")).select("v.*").collect(), strict=True):
            assert str((row[f"predicted_{i}"], row[f"discounted_{i}"])) == str(tuple(one))
