"""Edge cases on small frames built by the tests."""

import datetime as dt
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumen.functions.columns import md5_bucket, symmetric_deviation, symmetric_pct_delta
from lumen.operators.two_sample import mann_whitney_u, pair_dominance
from lumen.plans import devicelogs, experiment, kpi, region, text

D = dt.date
T = dt.datetime


def test_symmetric_deviation_cases(spark):
    rows = [(75.0, 100.0), (100.0, 75.0), (74.0, 100.0), (0.0, 0.0), (5.0, 0.0), (0.0, 5.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "c double, p double")
    got = [r[0] for r in df.select(symmetric_deviation(F.col("c"), F.col("p"))).collect()]
    assert got[0] == pytest.approx(25) and got[1] == pytest.approx(25) and got[2] == pytest.approx(26)
    assert got[3] is None and got[4] == 100 and got[5] == 100 and got[6] is None


def test_symmetric_pct_delta_and_half_even(spark):
    df = spark.createDataFrame([(110, 90), (90, 110), (None, 5), (0, 0), (1, 3)], "a bigint, b bigint")
    got = [r[0] for r in df.select(symmetric_pct_delta(F.col("a"), F.col("b"))).collect()]
    assert got == [20.0, -20.0, None, None, -100.0]
    h = spark.createDataFrame([(2.5,), (3.5,), (0.25,), (-14.25,)], "x double")
    assert [r[0] for r in h.select(F.bround("x", 0)).collect()][:2] == [2.0, 4.0]
    assert [r[0] for r in h.select(F.bround("x", 1)).collect()][2:] == [0.2, -14.2]


def test_md5_bucket_equals_python(spark):
    df = spark.range(0, 300).select(F.col("id").alias("u"))
    got = dict(df.select("u", md5_bucket(F.concat(F.col("u").cast("string"), F.lit("-exp_mess_1")), 50)
                         .alias("b")).collect())
    for u, b in got.items():
        assert b == int(hashlib.md5(f"{u}-exp_mess_1".encode()).hexdigest(), 16) % 50


def _feed(spark, rows):
    schema = "user_id bigint, post_id bigint, action string, time timestamp, gender int, age int, " \
             "country string, city string, os string, source string, exp_group int"
    return spark.createDataFrame(rows, schema)


def _row(user, day, action="view", hour=12, gender=1, age=30, os_="iOS", group=1):
    return (user, 1, action, T(2024, 4, day, hour), gender, age, "RU", "Msk", os_, "organic", group)


def test_lifecycle_new_retained_gone(spark):
    feed = _feed(spark, [_row(1, 1), _row(1, 2), _row(1, 4), _row(1, 4)])
    got = {(r.day.day, r.status): r.users for r in kpi.user_lifecycle(feed, D(2024, 4, 5)).collect()}
    assert got == {(1, "new"): 1, (2, "retained"): 1, (3, "gone"): -1, (4, "new"): 1, (5, "gone"): -1}
    got4 = {(r.day.day, r.status) for r in kpi.user_lifecycle(feed, D(2024, 4, 4)).collect()}
    assert (5, "gone") not in got4


def test_approx_lifecycle_matches_exact_on_small_days(spark):
    rows = [_row(u, d) for u in range(40) for d in (1, 2, 3) if (u + d) % 3 != 0]
    feed = _feed(spark, rows)
    exact = {(r.day, r.status): r.users for r in kpi.user_lifecycle(feed, D(2024, 4, 3)).collect()}
    approx = {(r.day, r.status): r.users for r in kpi.approx_user_lifecycle(feed, D(2024, 4, 3)).collect()}
    assert approx == exact


def test_cohort_and_churn_of_empty_series(spark):
    feed = _feed(spark, [_row(1, 2)])
    churn = kpi.churn_rate(kpi.cohort_retention(feed, D(2024, 4, 1), D(2024, 4, 30))).collect()
    assert churn[0].max_users is None and churn[0].churn_pct is None


def test_rank_statistics_with_ties(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (2, 2.0), (2, 3.0)], "g int, v double")
    mw = mann_whitney_u(df, "v", "g", 1, 2).first()
    assert mw.u_a == 0.5
    pdm = pair_dominance(df, "v", "g", 1, 2).first()
    assert (pdm.pairs, pdm.wins, pdm.ties) == (4, 0, 1)


def test_rank_statistics_brute_force(spark):
    rng = np.random.default_rng(7)
    a, b = rng.integers(0, 20, 300) / 10, rng.integers(0, 25, 280) / 10
    rows = [(1, float(x)) for x in a] + [(2, float(x)) for x in b] + [(1, None), (3, 1.0)]
    df = spark.createDataFrame(rows, "g int, v double").repartition(7)
    wins = int(sum((x > b).sum() for x in a))
    ties = int(sum((x == b).sum() for x in a))
    u = mann_whitney_u(df, "v", "g", 1, 2).first()
    assert u.u_a == pytest.approx(wins + 0.5 * ties)
    ub = mann_whitney_u(df, "v", "g", 2, 1).first()
    assert u.u_a + ub.u_a == pytest.approx(len(a) * len(b))
    assert u.p_value == pytest.approx(ub.p_value)
    d = pair_dominance(df, "v", "g", 1, 2).first()
    assert (d.wins, d.ties, d.pairs) == (wins, ties, len(a) * len(b))
    rev = pair_dominance(df, "v", "g", 2, 1).first()
    assert d.wins + rev.wins + d.ties == d.pairs


def test_smoothing_formula(spark):
    users = spark.createDataFrame([(1, 10, 1, 2), (1, 11, 0, 0), (1, 12, 1, 0)],
                                  "exp_group int, user_id bigint, likes bigint, views bigint")
    got = {r.user_id: r.smoothed_ctr for r in experiment.smoothed_ctr(users).collect()}
    assert got[10] == pytest.approx((1 + 5 * 1.0) / 7)
    assert got[11] == pytest.approx(5 * 1.0 / 5)


def test_welch_null_when_too_small(spark):
    df = spark.createDataFrame([(1, 0.5), (2, 0.1), (2, 0.3)], "exp_group int, ctr double")
    r = experiment.welch(df).first()
    assert r.statistic is None and r.p_value is None and r.n_a == 1


def _stats(spark, rows):
    return spark.createDataFrame(rows, "subject string, code string, district string, month int, "
                                       "year int, value double")


def test_region_empty_slice_null_district_and_january(spark):
    rows = [("s1", "c", "D1", 1, 2024, 10.0), ("s2", "c", None, 1, 2024, 4.0),
            ("s1", "c", "D1", 12, 2023, 30.0), ("s1", "c", "D2", 12, 2022, 2.5)]
    rep = {r.district: r for r in region.regional_report(_stats(spark, rows), "c", 1, 2024).collect()}
    total = rep[region.COUNTRY]
    assert total.value_1 == 14 and total.value_2 == 30 and total.value_3 == 2
    assert rep["D1"].value_3 is None and rep["D2"].value_1 is None
    assert None not in rep
    assert total.delta_1 == pytest.approx(round((14 - 30) / 22 * 100, 1))
    assert total.label_1.endswith("%") and total.sign_1 == "red"
    assert rep["D2"].label_1 is None and rep["D2"].sign_1 is None


def _snapshot(spark, rows):
    return spark.createDataFrame(rows, "external_did string, date date, first_event_datetime timestamp, "
                                       "last_event_datetime timestamp, push_token string, ios_ifa string, "
                                       "external_profile_id string, external_app_id string, internal_app_id string")


def _prepared(spark, rows):
    return spark.createDataFrame(rows, devicelogs.PREPARED_SCHEMA)


def _prow(did, hour, token=None, event="open", day=1):
    return (did, event, T(2024, 4, day, hour), "{}", D(2024, 4, day), token, None, None, "app", "external_system_1",
            "1", "FR", "France")


def test_device_merge_rules(spark):
    yesterday = _snapshot(spark, [("A", D(2024, 3, 31), T(2024, 3, 1), T(2024, 3, 2), "ta", None, None, "app", "1"),
                                  ("B", D(2024, 3, 31), T(2024, 3, 5), T(2024, 3, 6), "tb", None, None, "app", "1")])
    today = _prepared(spark, [_prow("B", 1, "z"), _prow("B", 2, "a"), _prow("B", 3, None), _prow("C", 4, None)])
    out = {r.external_did: r for r in devicelogs.merge_devices(today, yesterday, "1", D(2024, 4, 1)).collect()}
    assert out["A"].push_token == "ta" and out["A"].date == D(2024, 4, 1)
    assert out["B"].first_event_datetime == T(2024, 3, 5) and out["B"].last_event_datetime == T(2024, 4, 1, 3)
    assert out["B"].push_token == "a"
    assert out["C"].push_token is None and out["C"].first_event_datetime == T(2024, 4, 1, 4)
    coded = devicelogs.device_update_as_coded(today, yesterday, "1", D(2024, 4, 1))
    assert {r.external_did: r.push_token for r in coded.collect()}["B"] == "z"
    alone = devicelogs.merge_devices(today, None, "1", D(2024, 4, 1))
    assert sorted(r.external_did for r in alone.collect()) == ["B", "C"]


def test_unknown_system_is_an_error(spark):
    with pytest.raises(devicelogs.UnknownSystem):
        devicelogs.prepare_day("external_system_9", None, None, None, D(2024, 4, 1))


def test_vacancy_text_cleaning(spark):
    # made-up vacancy snippets for the test
    items = [("1", "n", ("Опыт <highlighttext>Python</highlighttext> и SQL", " данных для anal")),
             ("2", "n", (None, "x")), ("3", "n", ("a<highlighttext>b</highlighttext>", ""))]
    feeds = spark.createDataFrame(
        [(1, T(2024, 4, 1), "q", items), (2, T(2024, 4, 1), "q", [])],
        "response_id bigint, fetched_at timestamp, search_text string, "
        "items array<struct<id:string,name:string,snippet:struct<requirement:string,responsibility:string>>>")
    texts = {r.position: r.text for r in text.vacancy_text(feeds).collect()}
    assert texts[1] is None and len(texts) == 3
    toks = [(r.position, r.token) for r in text.vacancy_tokens(feeds).orderBy("position", "token_no").collect()]
    assert toks == [(0, "опыт"), (0, "python"), (0, "sql"), (0, "anal"), (2, "ab")]


def test_retention_by_source_uses_first_row_source(spark):
    rows = [
        (1, T(2024, 4, 1, 9), "organic"), (1, T(2024, 4, 2, 9), "ads"),      # later source ignored
        (2, T(2024, 4, 1, 8), "organic"), (2, T(2024, 4, 1, 8), "ads"),      # tie at first time: smallest
        (2, T(2024, 4, 3, 0), "ads"), (2, T(2024, 4, 3, 23, 59), "ads"),
        (3, T(2024, 4, 2, 23, 59, 59), "organic"), (3, T(2024, 4, 3, 0, 0, 1), "organic"),
        (4, T(2024, 4, 1, 12), "organic"), (4, T(2024, 4, 1, 12), "organic"),  # repeated row
    ]
    feed = spark.createDataFrame(rows, "user_id bigint, time timestamp, source string")
    got = {(r.cohort_day, r.source, r.day): (r.day_number, r.users, r.cohort_size, r.retention)
           for r in kpi.retention_by_source(feed).collect()}
    first = {}
    for u, t, s in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        first.setdefault(u, (t.date(), s))
    days = {(u, t.date()) for u, t, _ in rows}
    expected = {}
    for (u, d) in days:
        key = (*first[u], d)
        expected[key] = expected.get(key, 0) + 1
    size = {}
    for c, s in first.values():
        size[(c, s)] = size.get((c, s), 0) + 1
    assert set(got) == set(expected)
    for (c, s, d), n in expected.items():
        assert got[(c, s, d)] == ((d - c).days, n, size[(c, s)], n / size[(c, s)])
    assert first[2] == (D(2024, 4, 1), "ads") and got[(D(2024, 4, 1), "ads", D(2024, 4, 3))][:3] == (2, 1, 1)
    assert size[(D(2024, 4, 1), "organic")] == 2 and first[3] == (D(2024, 4, 2), "organic")
