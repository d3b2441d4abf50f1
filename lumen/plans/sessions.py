"""Sessions of activity, split where a user pauses for too long.

Two actions within one time bucket as wide as the allowed pause can never be
too far apart.  Actions are therefore first summed per user and bucket, with
partial aggregation before the shuffle, and only these sums are put in order
per user: at most 48 rows for each day of a user, however active they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.functions.columns import floor_slot
from lumen.sources.tables import read_table

PAUSE = dt.timedelta(minutes=30)


def app_sessions(feed: DataFrame, msgs: DataFrame, pause: dt.timedelta = PAUSE) -> DataFrame:
    """One row per session of a user over feed and sent messages.

    A session ends where the next action comes more than ``pause`` later; it
    may cross midnight and has no greatest length.  Repeated rows count as
    actions; rows without a time belong to no session.
    """
    micros = pause // dt.timedelta(microseconds=1)
    none = F.lit(0)
    actions = (feed.select("user_id", "time", (F.col("action") == "view").cast("int").alias("views"),
                           (F.col("action") == "like").cast("int").alias("likes"), none.alias("messages"))
               .unionByName(msgs.select("user_id", "time", none.alias("views"), none.alias("likes"),
                                        F.lit(1).alias("messages"))))
    sums = [F.coalesce(F.sum(c), none).cast("bigint").alias(c) for c in ("views", "likes", "messages")]
    pieces = (actions.where("time is not null").groupBy("user_id", floor_slot("time", micros).alias("bucket"))
              .agg(F.min("time").alias("session_start"), F.max("time").alias("session_end"), *sums))
    in_order = Window.partitionBy("user_id").orderBy("bucket")
    waited = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(in_order))
    numbered = (pieces.withColumn("opens", F.coalesce(waited > micros, F.lit(True)).cast("int"))
                .withColumn("session", F.sum("opens").over(in_order)))
    return (numbered.groupBy("user_id", "session")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), *sums)
            .drop("session"))


def app_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    return app_sessions(read_table(spark, root, "feed_actions"), read_table(spark, root, "message_actions"))
