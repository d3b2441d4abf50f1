"""Owners of devices, components of graphs and segments of users against plain versions, on rows made up by the tests."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from lumen.operators.components import connected_components
from lumen.plans.devices import NO_TRACKING, device_history, device_owners


def plain_components(links):
    """Least node reachable from each node."""
    least = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_chains_stars_and_loops(spark, tmp_path):
    rnd = random.Random(1)
    order = rnd.sample(range(300), 300)
    links = list(zip(order, order[1:]))                                    # one long chain in random order
    links += [(1000, n) for n in range(1001, 1400)]                        # a star
    links += [(rnd.randrange(2000, 2400), rnd.randrange(2000, 2400)) for _ in range(150)]
    links += [(5000, 5001)] * 3 + [(6000, 6000)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), str(tmp_path / "links"))
    wanted = plain_components([(a, b) for a, b in links if a != b])
    assert sorted(map(tuple, found.collect())) == sorted(wanted.items())
    none = connected_components(spark.createDataFrame([], "a long, b long"), str(tmp_path / "none"))
    assert none.count() == 0


def test_owners_are_linked_through_profiles_and_advertising_ids(spark, tmp_path):
    rnd = random.Random(2)
    values = [None, "", "  ", NO_TRACKING]
    rows = [(rnd.choice("12"), f"d{rnd.randrange(200)}", rnd.choice([*values, f"p{rnd.randrange(150)}"]),
             rnd.choice([*values, f"ad{rnd.randrange(150)}", "p1"])) for _ in range(400)]
    rows += rows[:30] + [("1", "alone", None, None)]
    links = []
    for app, did, profile, ad in rows:
        device = ("a device", f"{app}:{did}")
        links.append((device, device))
        links += [(device, ("profile", app + profile))] if profile not in values else []
        links += [(device, ("z ad", ad))] if ad not in values else []
    owner = {name: best[1] for (kind, name), best in plain_components(links).items() if kind == "a device"}
    df = spark.createDataFrame(rows, "internal_app_id string, external_did string, profile string, advertising_id string")
    found = {f"{r[0]}:{r[1]}": (r[2], r[3]) for r in device_owners(df, str(tmp_path / "work")).collect()}
    assert found == {d: (o, list(owner.values()).count(o)) for d, o in owner.items()}
    assert 1 < len(set(owner.values())) < len(owner)


def test_history_of_one_device_over_midnight(spark):
    at = [dt.datetime(2024, 4, 1, 23, 50) + dt.timedelta(minutes=10 * k) for k in range(6)]
    rows = [("1", "d", at[3], "b", None, None, "app"), ("1", "d", at[0], None, None, None, None),
            ("1", "d", at[1], "a", None, None, "app"), ("1", "d", at[2], None, "x", None, "app"),
            ("1", "d", at[2], None, "y", None, None), ("1", "d", at[4], "b", None, None, None),
            ("1", "d", at[5], "a", "y", None, None), ("1", "d", None, "z", "z", "z", "z")]
    df = spark.createDataFrame(rows * 2, "internal_app_id string, external_did string, event_datetime timestamp, "
                                         "push_token string, ios_ifa string, external_profile_id string, external_app_id string")
    found = [tuple(r)[2:] for r in device_history(df).orderBy("valid_from").collect()]
    assert found == [(at[0], at[1], None, None, None, None), (at[1], at[2], "a", None, None, "app"),
                     (at[2], at[3], "a", "y", None, "app"), (at[3], at[5], "b", "y", None, "app"),
                     (at[5], None, "a", "y", None, "app")]
