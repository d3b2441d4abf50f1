"""Replies between two people: which messages the receiver answers in time.

Messages of a pair are read from the latest to the earliest, day by day, while
the next message of each side is carried along: no two messages are ever
joined.  The first message of each side on the following day stands in for
that day, since a reply within 24 hours is written on the same day or the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.functions.columns import day_of, ratio
from lumen.sources.tables import read_table

DAY_MICROS = 24 * 3600 * 1_000_000


def answered_messages(msgs: DataFrame) -> DataFrame:
    """All messages with a receiver, with ``answered``: the receiver wrote back later, within 24 hours at most.

    One message may answer several earlier ones; a message at the same instant
    answers none.  Messages to oneself follow the same rule.
    """
    sent = (msgs.where(F.col("reciever_id").isNotNull() & F.col("user_id").isNotNull() & F.col("time").isNotNull())
            .select("*", F.unix_micros("time").alias("at"), day_of("time").alias("day"), F.lit(True).alias("counts")))
    following = (sent.groupBy("user_id", "reciever_id", F.date_sub("day", 1).alias("day")).agg(F.min("at").alias("at"))
                 .withColumn("counts", F.lit(False)))
    low = F.least("user_id", "reciever_id")
    later = (Window.partitionBy(low, F.greatest("user_id", "reciever_id"), "day").orderBy(F.desc("at"))
             .rangeBetween(Window.unboundedPreceding, -1))
    from_low = F.min(F.when(F.col("user_id") == low, F.col("at"))).over(later)
    from_high = F.min(F.when(F.col("reciever_id") == low, F.col("at"))).over(later)
    reply = F.when(F.col("user_id") == low, F.col("from_high")).otherwise(F.col("from_low"))
    return (sent.unionByName(following, allowMissingColumns=True)
            .withColumn("from_low", from_low).withColumn("from_high", from_high).where("counts")
            .select(*msgs.columns, F.coalesce(reply - F.col("at") <= DAY_MICROS, F.lit(False)).alias("answered")))


def message_reply_rate(msgs: DataFrame, group: str = "exp_group") -> DataFrame:
    """Messages, answered messages and their share per ``group`` of the sender."""
    return (answered_messages(msgs.select("user_id", "reciever_id", "time", group)).groupBy(group)
            .agg(F.count("*").alias("messages"), F.count_if("answered").alias("answered"))
            .withColumn("reply_rate", ratio("answered", "messages")))


def message_reply_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return message_reply_rate(read_table(spark, root, "dialog_messages"))
