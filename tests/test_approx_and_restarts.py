"""Error bounds of approximate jobs, idempotent writes, restarts and the classifier."""

import datetime as dt
import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lumen.plans import cube, devicelogs, experiment, kpi, text
from lumen.sources.tables import read_table
from tests.helpers import scale_dir

D = dt.date


@pytest.fixture(scope="module")
def root():
    return scale_dir("sf0.01")


def _new_dir():
    return tempfile.mkdtemp(prefix="lumen-case-")


def test_approx_dau_within_bounds(spark, root):
    exact = {r.day: r.users for r in kpi.dau_job(spark, root).collect()}
    approx = {r.day: r.users_approx for r in kpi.approx_dau_job(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.08 * n and (n >= 100 or approx[d] == n)


def test_approx_devices_within_bounds(spark, root):
    exact = {(r.internal_app_id, r.date): r.devices for r in devicelogs.active_devices_daily_job(spark, root).collect()}
    approx = {(r.internal_app_id, r.date): r.devices_approx
              for r in devicelogs.approx_active_devices_job(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.08 * n and (n >= 100 or approx[k] == n)


def test_approx_lifecycle_within_five_percent(spark, root):
    exact = {(r.day, r.status): r.users for r in kpi.user_lifecycle_job(spark, root).collect()}
    approx = {(r.day, r.status): r.users for r in kpi.approx_user_lifecycle_job(spark, root).collect()}
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * abs(n)
    assert set(approx) <= set(exact)


def test_approx_top_words_bounds(spark, root):
    counts = {r.word: r.n for r in text.word_counts_job(spark, root).collect()}
    total = sum(counts.values())
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    n200 = ranked[min(199, len(ranked) - 1)][1]
    got = {r.word: r.n_approx for r in text.approx_top_words_job(spark, root).collect()}
    assert len(got) <= 200
    for w, n in got.items():
        assert abs(n - counts[w]) <= 0.001 * total and counts[w] >= n200 - 0.002 * total
    for w, n in counts.items():
        if n >= n200 + 0.002 * total:
            assert w in got


def _one_response(spark, words):
    # a made-up response with one snippet for the test
    return spark.createDataFrame(
        [(1, dt.datetime(2024, 4, 1), "q", [("1", "n", (" ".join(words), ""))])],
        "response_id bigint, fetched_at timestamp, search_text string, "
        "items array<struct<id:string,name:string,snippet:struct<requirement:string,responsibility:string>>>")


def test_top_words_when_most_words_are_not_tracked(spark):
    common = {f"common{chr(97 + i)}": 3000 + 100 * i for i in range(10)}
    rare = ["rare" + "".join(chr(97 + int(d)) for d in str(i)) for i in range(20_000)]
    words = [w for w, n in common.items() for _ in range(n)] + rare
    got = {r.word: r.n_approx for r in text.approx_top_words(_one_response(spark, words), 10, 1000).collect()}
    assert got.keys() == common.keys()
    assert all(abs(n - common[w]) <= 0.0035 * len(words) for w, n in got.items())


def test_lemmas_of_the_caller(spark):
    lemmas = spark.createDataFrame([("wrote", "write"), ("written", "write")], "word string, lemma string")
    rows = text.word_frequency_lemmatized(_one_response(spark, ["wrote", "written", "write", "news"]), lemmas=lemmas)
    assert {r.word: r.n for r in rows.collect()} == {"write": 3, "news": 1}


def test_lemmatized_cloud_merges_plurals(spark):
    # made-up vacancy snippets for the test
    items = [("1", "n", ("systems system skills", " skill process processes")), ("2", "n", ("class", ""))]
    feeds = spark.createDataFrame(
        [(1, dt.datetime(2024, 4, 1), "q", items)],
        "response_id bigint, fetched_at timestamp, search_text string, "
        "items array<struct<id:string,name:string,snippet:struct<requirement:string,responsibility:string>>>")
    got = {r.word: r.n for r in text.word_frequency_lemmatized(feeds).collect()}
    assert got == {"system": 2, "skill": 2, "process": 2, "class": 1}


def test_sampled_share_close_and_repeatable(spark, root):
    users = experiment._users(spark, root)
    exact = experiment.prob_a_beats_b(users).first().share
    s1 = experiment.prob_a_beats_b_sampled(users).first().share
    s2 = experiment.prob_a_beats_b_sampled(users).first().share
    assert s1 == s2 and abs(s1 - exact) <= 0.02


def test_bootstrap_follows_the_exact_distribution(spark, root):
    users = experiment.user_ctr(read_table(spark, root, "feed_actions"))
    rows = users.toPandas()
    rng, wide = np.random.default_rng(5), {}
    for group, own in rows.groupby("exp_group"):  # a weight for every user and replicate, many more replicates
        sums = [rng.poisson(1, (500, len(own))) @ own[["likes", "views"]].to_numpy() for _ in range(60)]
        wide[group] = np.concatenate([s[:, 0] / s[:, 1] for s in sums])
    boot = experiment.poisson_bootstrap_ctr(users).toPandas()
    assert len(boot) == 2000
    for found, exact in ((boot.ctr_1, wide[1]), (boot.ctr_2, wide[2]), (boot["diff"], wide[2] - wide[1])):
        points = np.sort(np.concatenate([found, exact]))
        below = [np.searchsorted(np.sort(x), points, "right") / len(x) for x in (found, exact)]
        assert np.abs(below[0] - below[1]).max() < 0.05


def test_bootstrap_repeatable_and_share(spark, root):
    users = experiment._users(spark, root)
    b1 = experiment.poisson_bootstrap_ctr(users, replicates=400).orderBy("replicate").collect()
    b2 = experiment.poisson_bootstrap_ctr(users, replicates=400).orderBy("replicate").collect()
    assert b1 == b2 and len(b1) == 400
    iv = experiment.bootstrap_interval(experiment.poisson_bootstrap_ctr(users)).first()
    assert iv.p025 <= iv.p50 <= iv.p975 and 0 <= iv.share_positive <= 1


def test_cube_load_is_idempotent_per_day(spark, root):
    feed, msgs = read_table(spark, root, "feed_actions"), read_table(spark, root, "message_actions")
    table = os.path.join(_new_dir(), "cube")
    first = sorted(cube.activity_cube_load(feed, msgs, table, D(2024, 4, 29)).collect())
    cube.activity_cube_load(feed, msgs, table, D(2024, 4, 30))
    cube.activity_cube_load(feed, msgs, table, D(2024, 4, 30))
    all_rows = spark.read.parquet(table)
    assert sorted(all_rows.where(F.col("event_date") == D(2024, 4, 29)).select(*cube.CUBE_COLUMNS).collect()) == first
    once = cube.cube_by_dimension(cube.load_groups(feed, msgs, D(2024, 4, 30))).count()
    assert all_rows.where(F.col("event_date") == D(2024, 4, 30)).count() == once


def test_cube_dimension_sums_agree(spark, root):
    c = cube.dimension_cube_job(spark, root)
    per_dim = {(r.event_date, r.dimension): r.views for r in c.groupBy("event_date", "dimension")
               .agg(F.sum("views").alias("views")).collect()}
    for day in {d for d, _ in per_dim}:
        assert per_dim[(day, "gender")] >= per_dim.get((day, "age"), 0)


def test_prepare_day_rerun_and_dropped_count(spark, root):
    raw1, raw2, geo = devicelogs._raw(spark, root)
    table = os.path.join(_new_dir(), "prepared")
    a = devicelogs.prepare_raw_logs(spark, "external_system_1", raw1, raw2, geo, D(2024, 4, 15), table)
    rows_a = sorted(a.rows.collect(), key=str)
    b = devicelogs.prepare_raw_logs(spark, "external_system_1", raw1, raw2, geo, D(2024, 4, 15), table)
    assert sorted(b.rows.collect(), key=str) == rows_a
    day_raw = raw1.where(F.col("date") == D(2024, 4, 15)).count()
    assert len(rows_a) + a.dropped_rows == day_raw
    with pytest.raises(devicelogs.UnknownSystem):
        devicelogs.prepare_raw_logs(spark, "other", raw1, raw2, geo, D(2024, 4, 15), table)


def test_prepare_month_restart_skips_written_days(spark, root):
    raw1, raw2, geo = devicelogs._raw(spark, root)
    table = os.path.join(_new_dir(), "prepared")
    first_days = raw1.where(F.col("date") <= D(2024, 4, 10))
    devicelogs.prepare_logs_month(spark, first_days, raw2.where(F.col("date") <= D(2024, 4, 10)), geo, table)
    full = devicelogs.prepare_logs_month(spark, raw1, raw2, geo, table)
    expected = devicelogs.prepared_month(raw1, raw2, geo)
    assert full.count() == expected.count()
    assert full.exceptAll(expected).count() == 0
    per_day = {(r.internal_app_id, r.date): r.dropped_rows for r in devicelogs.dropped_rows(spark, table).collect()}
    assert len(per_day) == expected.select("internal_app_id", "date").distinct().count()
    assert sum(per_day.values()) == raw1.count() + raw2.count() - expected.count() > 0


def _cut_short(spark, path, rows):
    """Leave what a stop during the commit leaves: some files, but not the mark of a finished write."""
    rows.write.mode("overwrite").parquet(path)
    os.remove(os.path.join(path, "_SUCCESS"))


def test_days_cut_short_are_redone_and_finished_ones_kept(spark, root):
    raw1, raw2, geo = devicelogs._raw(spark, root)
    raw1, raw2 = (raw.where(F.col("date") <= D(2024, 4, 3)) for raw in (raw1, raw2))
    table, devices = os.path.join(_new_dir(), "prepared"), os.path.join(_new_dir(), "devices")
    half = devicelogs.partition_path(table, "1", D(2024, 4, 2))
    whole = devicelogs.prepare_logs_month(spark, raw1, raw2, geo, table)
    expected = sorted(whole.collect(), key=str)
    kept = devicelogs.partition_path(table, "1", D(2024, 4, 1))
    before = {f: os.stat(os.path.join(kept, f)).st_mtime_ns for f in os.listdir(kept)}
    few = whole.drop("internal_app_id", "date").limit(5)
    _cut_short(spark, half, spark.createDataFrame(few.collect(), few.schema))
    assert sorted(devicelogs.prepare_logs_month(spark, raw1, raw2, geo, table).collect(), key=str) == expected
    assert {f: os.stat(os.path.join(kept, f)).st_mtime_ns for f in os.listdir(kept)} == before
    devicelogs.prepare_logs_month(spark, raw1, raw2, geo, table, again={D(2024, 4, 1)})
    assert not set(before) & {f for f in os.listdir(kept) if f.startswith("part-")}

    whole = devicelogs.read_prepared(spark, table)
    start, days = devicelogs._snapshot(spark, root, "1"), (D(2024, 4, 1), D(2024, 4, 3))
    devicelogs.backfill_devices(spark, whole, devices, "1", *days, start)
    end = sorted(devicelogs.device_day(spark, devices, "1", days[1]).collect(), key=str)
    for day in (D(2024, 4, 2), D(2024, 4, 3)):
        table_of_day = devicelogs.device_day(spark, devices, "1", day).drop("date", "internal_app_id")
        rows = spark.createDataFrame(table_of_day.limit(3).collect(), table_of_day.schema)
        _cut_short(spark, devicelogs.partition_path(devices, "1", day), rows)
    assert devicelogs.backfill_devices(spark, whole, devices, "1", *days, start) == [D(2024, 4, 2), D(2024, 4, 3)]
    assert sorted(devicelogs.device_day(spark, devices, "1", days[1]).collect(), key=str) == end


def test_backfill_restart_equals_one_pass(spark, root):
    raw1, _, geo = devicelogs._raw(spark, root)
    prepared = devicelogs.unify_sys1(raw1, geo).where(F.col("event_name").isNotNull())
    start = devicelogs._snapshot(spark, root, "1")
    table = os.path.join(_new_dir(), "devices")
    assert len(devicelogs.backfill_devices(spark, prepared, table, "1", D(2024, 4, 1), D(2024, 4, 3), start)) == 3
    again = devicelogs.backfill_devices(spark, prepared, table, "1", D(2024, 4, 1), D(2024, 4, 6), start)
    assert again == [D(2024, 4, 4), D(2024, 4, 5), D(2024, 4, 6)]
    looped = devicelogs.read_device_partition(spark, table, "1", D(2024, 4, 6)).collect()
    one_pass = devicelogs.device_table_as_of(prepared.where(F.col("date") >= D(2024, 4, 1)), start, "1",
                                             D(2024, 4, 6)).drop("date", "internal_app_id").collect()
    assert sorted(map(tuple, looped), key=str) == sorted(map(tuple, one_pass), key=str)


def test_report_history_resumes(spark, root):
    feed = read_table(spark, root, "feed_actions")
    table = os.path.join(_new_dir(), "reports")
    kpi.write_report_history(feed, table, D(2024, 4, 2), D(2024, 4, 10))
    full = kpi.write_report_history(feed, table, D(2024, 4, 2), D(2024, 5, 1))
    got = {r.report_date: r for r in full.collect()}
    want = {r.report_date: r for r in kpi.kpi_report_history_job(spark, root).collect()}
    assert got.keys() == want.keys()
    for d, r in want.items():
        assert got[d].dau == r.dau and (got[d].ctr == r.ctr or (got[d].ctr is None and r.ctr is None))


def test_approx_lifecycle_beyond_the_exact_range(spark):
    # 400,000 users a day, of whom a tenth change
    days = spark.range(3).select(F.col("id").alias("d"), F.explode(F.sequence(F.lit(0), F.lit(399_999))).alias("u"))
    feed = days.select((F.col("u") + F.col("d") * 40_000).alias("user_id"),
                       F.expr("timestamp'2024-04-01 12:00:00' + make_dt_interval(cast(d AS int))").alias("time"))
    exact, approx = ({(r.day, r.status): r.users for r in job(feed, D(2024, 4, 3)).collect()}
                     for job in (kpi.user_lifecycle, kpi.approx_user_lifecycle))
    assert approx.keys() == exact.keys() and exact[D(2024, 4, 2), "gone"] == -40_000
    assert all(abs(approx[k] - n) <= 0.05 * abs(n) for k, n in exact.items())


def _letters(spark, folder):
    """Sixty small pictures of two letters: a dark bar that stands or lies."""
    rows = []
    for i in range(60):
        picture = np.full((12, 12, 4), 255, np.uint8)
        picture[(slice(None), 5) if i % 2 else (5, slice(None))] = [0, 0, i, 255]
        rows.append((i, f"file:/letters/{'AB'[i % 2]}/{i}.png", 12, 12, 4, 24, picture.tobytes()))
    spark.createDataFrame(rows, "image_id long, origin string, height int, width int, n_channels int, mode int, "
                                "data binary").write.parquet(folder)
    return spark.read.parquet(folder)
