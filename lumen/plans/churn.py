"""Chance that a user stays away for the next week.

What is known of a user are the days they were active, as bits of one number
counted back from the cutoff.  Users with the same pattern over the last two
weeks share one probability.  The model learns from earlier cutoffs, whose
following week lies before the cutoff, on one weighted row per pattern: its
training table has at most 3 * 2 ** 14 rows, however many users there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.functions.columns import DAY, as_date, day_of, ts_lit
from lumen.sources.tables import read_table

CUTOFF = dt.date(2024, 4, 23)
WEEK, SEEN_DAYS = 7, 14
EARLIER = (7, 8, 9)   # cutoffs to learn from, in days before the one asked for
OLDEST_BIT = 62


def active_days(feed: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per user seen up to ``cutoff``: ``days``, bit k set if active k days before it, and ``returned`` in the week after.

    Activity 62 or more days back shares the last bit.
    """
    ago = F.least(F.date_diff(F.lit(cutoff), day_of("time")), F.lit(OLDEST_BIT))
    known = F.col("time") < ts_lit(cutoff + DAY)
    bit = F.when(known, F.call_function("shiftleft", F.lit(1).cast("bigint"), ago))
    return (feed.where(F.col("time") < ts_lit(cutoff + (WEEK + 1) * DAY)).groupBy("user_id")
            .agg(F.bit_or(bit).alias("days"), F.coalesce(F.bool_or(~known), F.lit(False)).alias("returned"))
            .where("days is not null"))


def _features(pattern: str) -> Column:
    """Each of the last days, how long ago the last one was, and how many there were."""
    bits = [F.getbit(F.col(pattern), F.lit(k)).cast("double") for k in range(SEEN_DAYS)]
    last = [((F.col(pattern) % (1 << k) == 0)).cast("double") for k in range(1, SEEN_DAYS + 1)]
    return array_to_vector(F.array(*bits, *last, F.sqrt(F.bit_count(pattern)).cast("double")))


def churn_prediction(feed: DataFrame, cutoff: str | dt.date = CUTOFF) -> DataFrame:
    """``churn_probability`` of every user seen up to ``cutoff``, and whether they really ``churned``.

    A user churns if they have no row in the seven days after the cutoff.
    Rows after the cutoff decide ``churned`` alone.  Without any earlier week
    to learn from, probabilities stay near one half.
    """
    users = active_days(feed, as_date(cutoff)).withColumn("pattern", F.col("days") % (1 << SEEN_DAYS))
    past = F.explode(F.array(*[F.struct(
        (F.shiftright("days", k) % (1 << SEEN_DAYS)).alias("pattern"),
        (F.shiftright("days", k - WEEK) % (1 << WEEK) == 0).cast("double").alias("label"),
        (F.shiftright("days", k) > 0).alias("known")) for k in EARLIER]))
    learnt = users.select(past.alias("p")).where("p.known").groupBy("p.pattern", "p.label").agg(
        F.count("*").cast("double").alias("weight"))
    # one user of each outcome, so that both always occur
    both = feed.sparkSession.createDataFrame([(1, 0.0, 1.0), (1, 1.0, 1.0)], "pattern long, label double, weight double")
    # one sorted partition: the same sums in the same order give the same model
    rows = (learnt.unionByName(both).withColumn("features", _features("pattern"))
            .repartition(1).sortWithinPartitions("pattern", "label", "weight"))
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50, standardization=False).fit(rows)
    patterns = users.select("pattern").distinct().withColumn("features", _features("pattern"))
    scored = model.transform(patterns).select("pattern", vector_to_array("probability")[1].alias("churn_probability"))
    # at most 2 ** 14 patterns
    return users.join(F.broadcast(scored), "pattern").select("user_id", "churn_probability",
                                                              (~F.col("returned")).alias("churned"))


def churn_prediction_job(spark: SparkSession, root: str) -> DataFrame:
    return churn_prediction(read_table(spark, root, "feed_actions"))
