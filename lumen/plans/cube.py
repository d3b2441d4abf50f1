"""Per-user daily activity of feed and messenger and its per-dimension cube.

Feed groups are (day, user, gender, age, os) with views and likes; message
groups carry messages sent and distinct receivers per sender group, and
messages received and distinct senders per receiver.  The cube sums the
matched groups by each value of gender, age and os.

All days of a range are computed in one plan with the day as a grouping key.
The three dimensions are stacked with one generator (a single scan and one
shuffle, like GROUPING SETS) and aggregated with partial aggregation.  The
feed/message join keys include the demographics, compared null-safely.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.functions.columns import as_date, day_of, gender_label, in_days
from lumen.session import run_dir, utc_today
from lumen.sources.tables import read_table

DEMOGRAPHICS = ("gender", "age", "os")
CUBE_SUMS = ("views", "likes", "messages_received", "messages_sent", "users_received", "users_sent")
CUBE_COLUMNS = ("event_date", "dimension", "dimension_value") + CUBE_SUMS

MONTH_START = dt.date(2024, 4, 1)
MONTH_END = dt.date(2024, 4, 30)


def feed_groups(feed: DataFrame, first, last) -> DataFrame:
    """Views and likes per (event_date, user_id, gender, age, os) as stored."""
    first, last = as_date(first), as_date(last)
    return (feed.where(in_days("time", first, last))
            .groupBy(day_of("time").alias("event_date"), "user_id", *DEMOGRAPHICS)
            .agg(F.count_if(F.col("action") == "view").alias("views"),
                 F.count_if(F.col("action") == "like").alias("likes")))


def sent_groups(msgs: DataFrame, first, last) -> DataFrame:
    """Messages sent and distinct receivers per (event_date, sender group)."""
    first, last = as_date(first), as_date(last)
    return (msgs.where(in_days("time", first, last))
            .groupBy(day_of("time").alias("event_date"), "user_id", *DEMOGRAPHICS)
            .agg(F.count("reciever_id").alias("messages_sent"),
                 F.count_distinct("reciever_id").alias("users_sent")))


def received_by_user(msgs: DataFrame, first, last) -> DataFrame:
    """Messages received and distinct senders per (event_date, receiver)."""
    first, last = as_date(first), as_date(last)
    return (msgs.where(in_days("time", first, last) & F.col("reciever_id").isNotNull())
            .groupBy(day_of("time").alias("event_date"), F.col("reciever_id").alias("user_id"))
            .agg(F.count("*").alias("messages_received"),
                 F.count_distinct("user_id").alias("users_received")))


def message_groups(msgs: DataFrame, first, last) -> DataFrame:
    """One row per sender group with the user's received figures, plus receive-only users."""
    sent = sent_groups(msgs, first, last)
    recv = received_by_user(msgs, first, last)
    j = sent.join(recv, ["event_date", "user_id"], "full")
    zero = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("messages_sent", "users_sent", "messages_received", "users_received")]
    return j.select("event_date", "user_id", *DEMOGRAPHICS, *zero)


def _null_safe_keys(left: DataFrame, right: DataFrame):
    cond = [left["event_date"] == right["event_date"], left["user_id"] == right["user_id"]]
    cond += [left[c].eqNullSafe(right[c]) for c in DEMOGRAPHICS]
    return cond


def activity_join(feed: DataFrame, msgs: DataFrame, first, last) -> DataFrame:
    """Feed groups matched to message groups of the same user and demographics."""
    f = feed_groups(feed, first, last).alias("f")
    m = message_groups(msgs, first, last).alias("m")
    j = f.join(m, _null_safe_keys(f, m), "inner")
    return j.select("f.event_date", "f.user_id", *[f"f.{c}" for c in DEMOGRAPHICS],
                    "f.views", "f.likes", "m.messages_sent", "m.users_sent",
                    "m.messages_received", "m.users_received")


def cube_by_dimension(activity: DataFrame) -> DataFrame:
    """Sums per (event_date, dimension, value) for gender, age and os; null values left out."""
    stacked = activity.select(
        "event_date",
        F.stack(F.lit(3),
                F.lit("gender"), gender_label(F.col("gender")),
                F.lit("age"), F.col("age").cast("string"),
                F.lit("os"), F.col("os")).alias("dimension", "dimension_value"),
        *CUBE_SUMS)
    return (stacked.where(F.col("dimension_value").isNotNull())
            .groupBy("event_date", "dimension", "dimension_value")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in CUBE_SUMS]))


def dimension_cube(feed: DataFrame, msgs: DataFrame, first, last) -> DataFrame:
    """The activity cube of every day in ``first .. last``."""
    return cube_by_dimension(activity_join(feed, msgs, first, last))


def load_groups(feed: DataFrame, msgs: DataFrame, day) -> DataFrame:
    """Feed groups of ``day`` with the user's matching sent figures and all received figures.

    Groups without any message sent or received are dropped.
    """
    f = feed_groups(feed, day, day).alias("f")
    s = sent_groups(msgs, day, day).alias("s")
    r = received_by_user(msgs, day, day).alias("r")
    fs = f.join(s, _null_safe_keys(f, s), "left")
    fsr = fs.join(r, (F.col("f.event_date") == F.col("r.event_date"))
                  & (F.col("f.user_id") == F.col("r.user_id")), "left")
    z = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c.split(".")[1])
         for c in ("s.messages_sent", "s.users_sent", "r.messages_received", "r.users_received")]
    out = fsr.select("f.event_date", "f.user_id", *[f"f.{c}" for c in DEMOGRAPHICS],
                     "f.views", "f.likes", *z)
    return out.where(F.col("messages_sent") + F.col("messages_received") > 0)


def activity_cube_load(feed: DataFrame, msgs: DataFrame, table_path: str, day=None) -> DataFrame:
    """Compute the day's cube (default yesterday) and replace its partition at ``table_path``.

    The table (parquet, partitioned by event_date) is created if absent; only
    the day's partition is replaced, so reruns add no duplicates.  Returns the
    day's rows read back from the table.
    """
    day = as_date(day) if day is not None else utc_today() - dt.timedelta(days=1)
    cube = cube_by_dimension(load_groups(feed, msgs, day)).select(*CUBE_COLUMNS)
    # the day's folder is written by name, so that a day without rows replaces earlier ones too
    cube.drop("event_date").write.mode("overwrite").parquet(f"{table_path}/event_date={day}")
    spark = feed.sparkSession
    return (spark.read.schema(cube.schema).parquet(table_path).where(F.col("event_date") == F.lit(day))
            .select(*CUBE_COLUMNS))


# ---- entry points over a folder of tables ---------------------------------

def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "feed_actions"), read_table(spark, root, "message_actions")


def user_feed_daily_job(spark: SparkSession, root: str, day=MONTH_END) -> DataFrame:
    feed, _ = _inputs(spark, root)
    return feed_groups(feed, day, day).select("event_date", "user_id", *DEMOGRAPHICS, "views", "likes")


def user_messages_daily_job(spark: SparkSession, root: str, day=MONTH_END) -> DataFrame:
    _, msgs = _inputs(spark, root)
    return message_groups(msgs, day, day)


def activity_join_job(spark: SparkSession, root: str, day=MONTH_END) -> DataFrame:
    return activity_join(*_inputs(spark, root), day, day)


def dimension_cube_job(spark: SparkSession, root: str, first=MONTH_START, last=MONTH_END) -> DataFrame:
    return dimension_cube(*_inputs(spark, root), first, last)


def activity_cube_load_job(spark: SparkSession, root: str, day=None, table_path: str | None = None) -> DataFrame:
    """Load yesterday's cube (``day`` defaults to the sample month's last day)."""
    day = day if day is not None else MONTH_END
    target = table_path or run_dir(spark, "activity_cube")
    return activity_cube_load(*_inputs(spark, root), target, day)
