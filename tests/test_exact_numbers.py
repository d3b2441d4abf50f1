"""Cases in which rounding, overflow, missing rows or file layout once could change a result."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumen.operators import histogram, two_sample
from lumen.plans import cube, experiment, region


def test_mann_whitney_with_millions_of_ties(spark):
    ties = spark.range(3_000_000).select(F.lit(0.0).alias("x"), (F.col("id") % 2).alias("g"))
    row = two_sample.mann_whitney_u(ties.unionByName(spark.createDataFrame([(1.0, 0)], "x double, g long")), "x", "g", 0, 1).first()
    assert row.n_a + row.n_b == 3_000_001 and 0 < row.p_value <= 1


def test_mann_whitney_known_p_value(spark):
    rows = [(float(x), 0) for x in (1, 2, 3, 4, 5)] + [(float(x), 1) for x in (6, 7, 8, 9, 10)]
    row = two_sample.mann_whitney_u(spark.createDataFrame(rows, "x double, g long"), "x", "g", 0, 1).first()
    # U = 0, mean 12.5, variance 5 * 5 * 11 / 12: z = (12.5 - 0.5) / 4.787
    assert row.u_a == 0 and row.p_value == pytest.approx(0.012186, abs=1e-5)


def test_regional_sums_are_decimal_and_total_is_always_there(spark):
    values = [0.1] * 5 + [14071.0]
    stats = spark.createDataFrame([("r", "c", "D", 3, 2024, v) for v in values] + [("r", "c", "D", 3, 2024, 0.3)] * 3
                                  + [("r", "c", "D", 3, 2024, 0.1)],
                                  "subject string, code string, district string, month int, year int, value double")
    rows = {r.district: r.value_1 for r in region.regional_report(stats, "c", 3, 2024).collect()}
    assert rows["D"] == 14072  # 14072.5 to the even number
    missing = region.regional_report(stats, "other", 3, 2024).collect()
    assert [(r.district, r.value_1, r.value_5) for r in missing] == [(region.COUNTRY, 0, 0)]


def test_day_without_rows_clears_its_partition(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    feed, messages = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("feed_actions", "message_actions"))
    day, table = dt.date(2024, 4, 30), str(tmp_path / "cube")
    assert cube.activity_cube_load(feed.limit(0), messages, table, day).count() == 0
    assert cube.activity_cube_load(feed, messages, table, day).count() > 0
    assert cube.activity_cube_load(feed.limit(0), messages, table, day).count() == 0


def test_exact_quantiles_equal_the_built_in(spark):
    rows = spark.range(1001).select((F.col("id") * 37 % 101 / 7).alias("x"))
    for some in (rows, rows.limit(1), rows.limit(2), rows.limit(10)):
        got = histogram.exact_quantiles(some, "x", [0.25, 0.75]).first().q
        assert got == pytest.approx(some.agg(F.percentile("x", F.array(F.lit(0.25), F.lit(0.75)))).first()[0])
    assert histogram.exact_quantiles(rows.limit(0), "x", [0.5]).first().q == [None]


def test_experiment_report_by_hand(spark, tmp_path):
    # made-up feed rows: user, group, likes, views
    people = [(1, 1, 1, 4), (2, 1, 2, 4), (3, 2, 3, 4), (4, 2, 4, 4), (5, 2, 0, 2), (6, 2, 1, 0)]
    rows = [(user, group, action, dt.datetime(2024, 4, 9, 12)) for user, group, likes, views in people
            for action in ["like"] * likes + ["view"] * views]
    feed = spark.createDataFrame(rows, "user_id long, exp_group int, action string, time timestamp")
    report = experiment.experiment_report(feed, str(tmp_path / "report"), replicates=20)
    tests = {(r.test, r.metric): r for r in report.tests.collect()}
    # CTR 0.25 and 0.5 against 0.75, 1 and 0: two of six pairs are won
    assert tests["prob_a_gt_b", "ctr"].statistic == pytest.approx(2 / 6)
    assert tests["mannwhitney", "ctr"].statistic == 2
    welch = tests["welch", "ctr"]
    assert (welch.n_a, welch.n_b) == (2, 3)
    assert welch.statistic == pytest.approx((0.375 - 7 / 12) / (0.03125 / 2 + 0.2708333 / 3) ** 0.5, abs=1e-6)
    assert report.bootstrap.count() == 20
    assert report.histogram.agg(F.sum("users")).first()[0] == 5
