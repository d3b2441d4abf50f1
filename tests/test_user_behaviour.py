"""Sessions, funnels, replies, split checks, churn and recommendations against plain versions.

All event rows are made up by the tests, unless a test names a table.
"""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lumen.functions.stats import chi_square_upper
from lumen.plans.churn import churn_prediction
from lumen.plans.funnel import PURCHASE_STEPS, ordered_funnel
from lumen.plans.recommend import post_recommendations
from lumen.plans.replies import answered_messages
from lumen.plans.sessions import app_sessions
from lumen.plans.split_check import experiment_split_check
from lumen.sources.tables import read_table
from tests.helpers import scale_dir

T0 = dt.datetime(2024, 4, 10, 22)
MINUTE, MICRO = dt.timedelta(minutes=1), dt.timedelta(microseconds=1)


def test_sessions_equal_a_walk_through_each_user(spark):
    rnd = random.Random(1)
    pauses = [0 * MINUTE, 7 * MINUTE, 30 * MINUTE, 30 * MINUTE + MICRO, 45 * MINUTE, 600 * MINUTE]
    rows = []
    for user in range(30):
        at = T0 + rnd.random() * MINUTE
        for _ in range(rnd.randint(1, 40)):
            at += rnd.choice(pauses)
            rows += [(user, at, rnd.choice(["view", "like", "message", "other"]))] * rnd.choice([1, 1, 2])
    wanted = []
    for user in range(30):
        last = None
        for _, at, kind in sorted(r for r in rows if r[0] == user):
            if last is None or at - last > 30 * MINUTE:
                wanted.append([user, at, at, 0, 0, 0])
            wanted[-1][2] = last = at
            if kind != "other":
                wanted[-1][3 + ["view", "like", "message"].index(kind)] += 1
    rnd.shuffle(rows)
    feed = spark.createDataFrame([r for r in rows if r[2] != "message"] + [(99, None, "view")],
                                 "user_id long, time timestamp, action string")
    sent = spark.createDataFrame([r for r in rows if r[2] == "message"], "user_id long, time timestamp, action string")
    assert sorted(map(list, app_sessions(feed, sent).collect())) == sorted(wanted)


def test_funnel_equals_a_search_for_the_steps(spark):
    rnd = random.Random(2)
    names = [*PURCHASE_STEPS, "scroll", None]
    rows = [(rnd.choice("ab"), f"d{rnd.randrange(40)}", rnd.choice(names),
             T0 + rnd.randrange(8) * 10 * MINUTE + rnd.choice([0, 0, 1, 50]) * MICRO * 1_000_000) for _ in range(900)]
    rows += rows[:200]
    events = defaultdict(set)
    for app, device, name, at in rows:
        events[app, at.date(), device].add((at, name))
    reached = Counter()
    for (app, day, _), own in events.items():
        last = dt.datetime.min
        for step, name in enumerate(PURCHASE_STEPS, 1):
            last = min((at for at, n in own if n == name and at > last), default=None)
            if last is None:
                break
            reached[app, day, step] += 1
    wanted = {(app, day, step, name, reached[app, day, step], reached[app, day, step] / reached[app, day, 1])
              for app, day, first in reached if first == 1 for step, name in enumerate(PURCHASE_STEPS, 1)}
    df = spark.createDataFrame(rows, "app string, device string, name string, time timestamp").repartition(5)
    found = ordered_funnel(df, "app", "device", "name", "time")
    assert {tuple(r) for r in found.collect()} == wanted and {w[4] for w in wanted if w[2] == 4} != {0}


def test_replies_equal_a_look_at_all_pairs(spark):
    rnd = random.Random(3)
    day = dt.timedelta(days=1)
    rows = []
    for _ in range(150):
        a, b, at = rnd.randrange(6), rnd.choice([*range(6), None]), T0 + rnd.randrange(3000) * MINUTE
        rows.append((a, b, at))
        if b is not None and rnd.random() < 0.7:
            rows.append((b, a, at + rnd.choice([0 * day, MICRO, day, day + MICRO, day / 2, 2 * day])))
    rows += rows[:20]
    wanted = [(a, b, at, any(x == b and y == a and at < t <= at + day for x, y, t in rows))
              for a, b, at in rows if b is not None]
    df = spark.createDataFrame(rows, "user_id long, reciever_id long, time timestamp").repartition(4)
    assert sorted(map(tuple, answered_messages(df).collect())) == sorted(wanted)
    assert {w[3] for w in wanted} == {True, False}


@pytest.mark.parametrize("x,df,p", [(3.841458820694124, 1, 0.05), (18.307038053275146, 10, 0.05), (0.0, 3, 1.0),
                                    (2.0, 2, 0.36787944117144233), (112.32879252029733, 80, 0.01), (1400.0, 4, 0.0)])
def test_chi_square_tail_at_known_points(x, df, p):
    assert chi_square_upper(x, df) == pytest.approx(p, rel=1e-9, abs=1e-200)


def test_split_check_equals_plain_counts(spark):
    rnd = random.Random(4)
    rows = []
    for user in range(400):
        group, gender, source = rnd.randrange(3), rnd.choice([0, 1, None]), rnd.choice(["ads", "organic"])
        for _ in range(rnd.randint(1, 3)):
            rows.append((user, T0, group if rnd.random() < 0.97 else 1, gender, rnd.choice(["RU", " ru", None]),
                         rnd.choice(["iOS", "IOS ", "Android"]), source))
    rows += [(900, T0 + dt.timedelta(days=9), 7, 1, "xx", "yy", "zz"), *rows[:50]]
    seen = defaultdict(list)
    for row in rows:
        if row[1] == T0:
            seen[row[0]].append(row[2:])
    single = {u: own for u, own in seen.items() if len({g for g, *_ in own}) == 1}

    def tested(cells, expected, df):
        chi2 = sum((cells.get(k, 0) - e) ** 2 / e for k, e in expected.items()) if df > 0 else None
        return sum(cells.values()), chi2, df, chi_square_upper(chi2, df) if df > 0 else None

    sizes = Counter(own[0][0] for own in single.values())
    wanted = {"users": tested(sizes, {g: len(single) / len(sizes) for g in sizes}, len(sizes) - 1)}
    for i, trait in enumerate(("gender", "country", "os", "source"), 1):
        cells = Counter()
        for own in single.values():
            values = [x[i].strip().lower() if isinstance(x[i], str) else str(x[i]) for x in own if x[i] is not None]
            if values:
                cells[own[0][0], min(values)] += 1
        groups, kinds = Counter(), Counter()
        for (g, v), n in cells.items():
            groups[g] += n
            kinds[v] += n
        wanted[trait] = tested(cells, {(g, v): groups[g] * kinds[v] / sum(cells.values()) for g in groups for v in kinds},
                               (len(groups) - 1) * (len(kinds) - 1))
    feed = spark.createDataFrame(rows, "user_id long, time timestamp, exp_group int, gender int, country string, "
                                       "os string, source string").repartition(4)
    found = {r["check_name"]: r for r in experiment_split_check(feed).collect()}
    assert found.keys() == wanted.keys()
    for name, (users, chi2, df, p) in wanted.items():
        row = found[name]
        assert (row["users"], row["df"], row["mixed_users"]) == (users, df, len(seen) - len(single))
        assert row["chi2"] == (chi2 if chi2 is None else pytest.approx(chi2, rel=1e-9))
        assert row["p_value"] == (p if p is None else pytest.approx(p, rel=1e-9))
    empty = experiment_split_check(feed.limit(0)).collect()
    assert len(empty) == 5 and all(r["users"] == 0 and r["p_value"] is None for r in empty)


def test_churn_is_predicted_from_the_past_alone(spark):
    feed = read_table(spark, scale_dir("sf0.01"), "feed_actions")
    scored = {r["user_id"]: r for r in churn_prediction(feed).collect()}
    past = feed.where("time < timestamp'2024-04-24'")
    assert len(scored) == past.select("user_id").distinct().count() > 1000
    without_later = {r["user_id"]: r["churn_probability"] for r in churn_prediction(past.repartition(7)).collect()}
    assert without_later == {u: r["churn_probability"] for u, r in scored.items()}
    back = {r[0] for r in feed.where("time >= timestamp'2024-04-24'").select("user_id").distinct().collect()}
    assert all(r["churned"] == (u not in back) for u, r in scored.items())
    gone, other = ([r["churn_probability"] for r in scored.values() if r["churned"] == c] for c in (True, False))
    right = sum((a > b) + (a == b) / 2 for a in gone for b in other)
    assert right / (len(gone) * len(other)) >= 0.85
    assert sum((r["churn_probability"] - r["churned"]) ** 2 for r in scored.values()) / len(scored) <= 0.16


def test_churn_without_a_week_to_learn_from(spark):
    feed = spark.createDataFrame([(1, dt.datetime(2024, 4, 23, 5)), (2, dt.datetime(2024, 4, 24))],
                                 "user_id long, time timestamp")
    (row,) = churn_prediction(feed).collect()
    assert row["user_id"] == 1 and 0 <= row["churn_probability"] <= 1 and row["churned"]


def test_recommendations_follow_the_readers_taste(spark, tmp_path):
    rnd = random.Random(6)
    rows = []
    for user in range(120):  # even readers like even posts, odd ones odd posts
        for post in rnd.sample(range(user % 2, 120, 2), 20):
            rows.append((user, post, "like", T0))
        rows += [(user, rnd.randrange(120), "view", T0)] * 2
    rows += [(500, 7, "view", T0), (501, 8, "like", dt.datetime(2024, 4, 24))]       # no likes; too late
    rows += [(502, post, "view", T0) for post in range(115)]                         # five posts are left
    feed = spark.createDataFrame(rows, "user_id long, post_id long, action string, time timestamp")
    found = defaultdict(list)
    for r in post_recommendations(feed, str(tmp_path / "a"), segments=4).orderBy("user_id", "rank").collect():
        found[r["user_id"]].append(r)
    assert found.keys() == {*range(120), 500, 502}
    seen = {(u, p) for u, p, *_ in rows}
    for user, own in found.items():
        posts, scores = [r["post_id"] for r in own], [r["score"] for r in own]
        assert [r["rank"] for r in own] == list(range(1, (5 if user == 502 else 10) + 1))
        assert len(set(posts)) == len(posts) and not any((user, p) in seen for p in posts)
        assert scores == sorted(scores, reverse=True)
    same = [p["post_id"] % 2 == u % 2 for u in range(120) for p in found[u]]
    assert sum(same) / len(same) > 0.9
    views = feed.where(F.col("action") == "view")
    assert post_recommendations(views, str(tmp_path / "b")).where("rank = 1").count() == 122
