"""Raw-file readers and the catalog table loader, on small files written by the tests."""

import datetime as dt
import json
import os
import struct
import zlib

import numpy as np
import pytest

from lumen.plans import  text
from lumen.sources.files import (VACANCY_COLUMNS, load_catalog_table,
                                 read_vacancy_responses)
from lumen.sources.tables import read_query, read_region_csv


def _png_rgba(path: str, pixels: np.ndarray) -> None:
    """Write an 8-bit RGBA picture (height x width x 4) as an uncompressed-filter PNG."""
    h, w, _ = pixels.shape
    raw = b"".join(b"\x00" + pixels[y].astype(np.uint8).tobytes() for y in range(h))

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    header = struct.pack(">IIBBBBB", w, h, 8, 6, 0, 0, 0)
    with open(path, "wb") as f:
        f.write(b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw))
                + chunk(b"IEND", b""))


def test_vacancy_responses_feed_the_text_job(spark, tmp_path):
    # made-up search responses: a normal one, one with a null snippet part, one without items
    docs = {
        "a.json": {"found": 2, "items": [
            {"id": "1", "name": "Analyst", "snippet": {"requirement": "SQL, Python", "responsibility": " reports"}},
            {"id": "2", "name": "Engineer", "snippet": {"requirement": "Spark", "responsibility": None}}]},
        "b.json": {"found": 0, "items": []},
        "c.json": {"found": 0},
    }
    for name, doc in docs.items():
        (tmp_path / name).write_text(json.dumps(doc, indent=2))
    feeds = read_vacancy_responses(spark, str(tmp_path), search_text="analyst")
    assert feeds.columns == VACANCY_COLUMNS
    rows = feeds.collect()
    assert len(rows) == 3 and len({r.response_id for r in rows}) == 3
    assert sorted(len(r["items"]) for r in rows) == [0, 0, 2]
    assert all(r.search_text == "analyst" and r.fetched_at is not None for r in rows)
    items = {r.item_id: r.text for r in text.vacancy_text(feeds).collect()}
    assert items == {"1": "SQL, Python reports", "2": None}


def test_catalog_table_load_replaces_repeated_partitions(spark):
    name = "activity_cube_load_check"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    day1 = spark.createDataFrame([("2024-01-01", "os", "iOS", 3), ("2024-01-01", "os", "Android", 4)],
                                 "event_date string, dimension string, dimension_value string, views bigint")
    day2 = spark.createDataFrame([("2024-01-02", "os", "iOS", 5)],
                                 "event_date string, dimension string, dimension_value string, views bigint")
    load_catalog_table(day1, name, ["event_date"])
    load_catalog_table(day2.select("views", "dimension_value", "dimension", "event_date"), name, ["event_date"])
    load_catalog_table(day1, name, ["event_date"])
    got = sorted(tuple(r) for r in spark.table(name).select("event_date", "dimension_value", "views").collect())
    assert got == [("2024-01-01", "Android", 4), ("2024-01-01", "iOS", 3), ("2024-01-02", "iOS", 5)]
    load_catalog_table(day2, name, ["event_date"], replace_partitions=False)
    assert spark.table(name).where("event_date = '2024-01-02'").count() == 2
    spark.sql(f"DROP TABLE {name}")
    assert not os.path.exists(os.path.join(spark.conf.get("spark.sql.warehouse.dir").replace("file:", ""), name))


def test_truncated_response_fails_or_is_skipped(spark, tmp_path):
    # made-up responses: one complete, one cut off in the middle of an item
    (tmp_path / "ok.json").write_text(json.dumps({"items": [{"id": "7", "name": "Analyst",
                                                              "snippet": {"requirement": "SQL",
                                                                          "responsibility": " dashboards"}}]}))
    (tmp_path / "cut.json").write_text('{"items": [{"id": "8", "name": "Eng')
    with pytest.raises(Exception):
        read_vacancy_responses(spark, str(tmp_path)).collect()
    kept = read_vacancy_responses(spark, str(tmp_path), skip_corrupt=True).collect()
    assert len(kept) == 1 and kept[0]["items"][0]["id"] == "7"


SLOT_QUERY = """
SELECT f.*, m.users_message, m.messages
FROM (SELECT date_trunc('minute', window(time, '15 minutes').start) AS slot, count(DISTINCT user_id) AS users_feed,
             count_if(action = 'like') AS likes, count_if(action = 'view') AS views
      FROM {feed_actions} WHERE time >= :start AND time < :end GROUP BY slot) f
JOIN (SELECT date_trunc('minute', window(time, '15 minutes').start) AS slot, count(DISTINCT user_id) AS users_message,
             count(reciever_id) AS messages
      FROM {message_actions} WHERE time >= :start AND time < :end GROUP BY slot) m USING (slot)
"""


def test_query_parameters_are_values_not_text(spark):
    spark.range(3).createOrReplaceTempView("numbers")
    assert read_query(spark, "SELECT :x AS x FROM numbers", x="1 FROM numbers; --").distinct().first()["x"].startswith("1 FROM")
    with pytest.raises(ValueError, match="feed_actions"):
        read_query(spark, "SELECT * FROM {feed_actions}")


def test_region_csv_as_delivered(spark, tmp_path):
    (tmp_path / "stats.csv").write_text(
        "Субъект,Код ОКПД-2,Округ,Месяц,Год,Значение\nТомская область,10.51.1,Сибирский,3,2024,12.5\n"
        "\"Москва, город\",10.51.1,,3,2024,\n", encoding="utf-8")
    found = read_region_csv(spark, str(tmp_path / "stats.csv"))
    assert found.dtypes == [("subject", "string"), ("code", "string"), ("district", "string"), ("month", "int"),
                            ("year", "int"), ("value", "double")]
    assert sorted(map(tuple, found.collect())) == [("Москва, город", "10.51.1", None, 3, 2024, None),
                                                   ("Томская область", "10.51.1", "Сибирский", 3, 2024, 12.5)]
