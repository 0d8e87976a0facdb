"""Tests for holdouts and samples: exact sizes, unbiased sampling and independence from input partitioning."""

from math import ceil, sqrt

from barsift.operators.splits import build_stratified_splits, with_holdout
from tests.support import assert_tables_equal, frame


def assert_stratified_holdout(labels, holdout_mask) -> None:
    holdout_size = ceil(len(labels) / 5)
    assert holdout_mask.sum() == holdout_size
    for _, stratum_mask in holdout_mask.groupby(labels):
        assert (
            abs(stratum_mask.sum() - len(stratum_mask) * holdout_size / len(labels)) < 1
        )


def test_holdout_is_stratified_per_group_and_independent_of_partitioning(spark):
    df = spark.range(9000).selectExpr(
        "string(int(log(1.3, id + 1))) AS symbol",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' + make_dt_interval(0, 0, int(id)) AS bar_time",
        "double(id % 97 = 0) AS return_5m",
        "double(id % 3) AS return_15m",
    )
    targets = ["return_5m", "return_15m"]
    split_table = with_holdout(
        df, build_stratified_splits(targets), ["symbol"]
    ).toArrow()
    for _, group in split_table.to_pandas().groupby("symbol"):
        for target in targets:
            assert_stratified_holdout(group[target] > 0, group[f"held_{target}"])
    assert_tables_equal(
        with_holdout(df.repartition(3), build_stratified_splits(targets), ["symbol"]),
        split_table,
    )
