"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("feed_actions", "message_actions", "dialog_messages", "tracker_one_logs", "tracker_two_logs",
          "geo_countries", "device_snapshots", "region_stats", "vacancy_feeds", "glyph_images")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, columns) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns) -> list[tuple]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    out = []
    for r in rel.fetchall():
        rec = dict(zip(names, r))
        out.append(tuple(_norm(rec[c]) for c in columns))
    return out


def assert_same_rows(left: list[tuple], right: list[tuple], rel=1e-9, abs_=1e-9):
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    ls, rs = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    for a, b in zip(ls, rs):
        assert len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b)), \
            f"rows differ: {a} vs {b}"
