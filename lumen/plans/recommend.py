"""Posts to recommend, from what a reader and readers like them have liked.

Likes are factorised (alternating least squares), readers with similar factors
form a segment, and every segment ranks all posts by its taste.  A reader who
has seen n posts finds ten new ones among the first n + 10 of their segment,
so the work grows with the number of posts seen and likes given, and nobody's
likes are ever paired with each other.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.functions.columns import DAY, as_date, ts_lit
from lumen.operators.ordering import with_positions
from lumen.session import run_dir
from lumen.sources.sinks import write_table
from lumen.sources.tables import read_table

LAST_DAY = dt.date(2024, 4, 23)
SEGMENTS, FACTORS = 24, 8
#: So many first posts of each segment's list are broadcast; only readers who have seen more look further down.
HEAD = 1000


def _number(column: str) -> Column:
    """The factorisation takes ids of 31 bits; two ids that share one merely share their factors."""
    return F.pmod(F.xxhash64(column), F.lit(2 ** 31 - 1)).cast("int")


def taste_segments(likes: DataFrame, segments: int = SEGMENTS, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """(user, segment) and (post, scores): the segment of each reader, and what each segment makes of each post."""
    model = ALS(rank=FACTORS, maxIter=6, regParam=0.05, alpha=20.0, implicitPrefs=True, seed=seed, userCol="user",
                itemCol="post", ratingCol="liked").fit(likes)
    readers = model.userFactors.select(F.col("id").alias("user"), array_to_vector("features").alias("features"))
    clusters = KMeans(k=segments, seed=seed, maxIter=10, predictionCol="segment").fit(readers)
    tastes = [F.array(*[F.lit(float(x)) for x in centre]) for centre in clusters.clusterCenters()]
    scores = F.array(*[F.aggregate(F.zip_with("features", taste, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
                       for taste in tastes])
    return (clusters.transform(readers).select("user", "segment"),
            model.itemFactors.select(F.col("id").alias("post"), scores.alias("scores")))


def ranked_posts(posts: DataFrame, scores: DataFrame, segments: int) -> DataFrame:
    """(segment, place, post_id, score): every post at its place in each segment's list.

    Segment 0, for readers without likes, goes by the number of likers.
    """
    count = posts.count()
    nobody = F.array_repeat(F.lit(-1.0), segments)  # posts that nobody liked come last
    most = posts.agg(F.greatest(F.max("likers"), F.lit(1))).scalar()
    listed = posts.join(scores, "post", "left").select("post_id", F.posexplode(
        F.concat(F.array(F.col("likers") / most), F.coalesce("scores", nobody))).alias("segment", "score"))
    # all lists are equally long: places are counted over all of them at once, in many tasks
    held = F.greatest(F.lit(-1.0), F.least(F.lit(2.0), F.col("score")))
    placed = with_positions(listed, F.col("segment") * 4 - held, tie_break=["post_id"])
    return placed.select("segment", F.pmod("position", F.lit(count)).alias("place"), "post_id", held.alias("score"))


def post_recommendations(feed: DataFrame, work: str, last_day: str | dt.date = LAST_DAY, wanted: int = 10,
                         segments: int = SEGMENTS) -> DataFrame:
    """The ``wanted`` best unseen posts (user_id, rank, post_id, score) of every reader up to ``last_day``.

    Later rows are ignored.  A reader gets fewer posts only if fewer are left
    that they have neither viewed nor liked.  ``work`` is a folder for the
    tables in between.
    """
    spark = feed.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        write_table(df, os.path.join(work, name))
        return spark.read.schema(df.schema).parquet(os.path.join(work, name))

    seen = kept(feed.where(F.col("time") < ts_lit(as_date(last_day) + DAY)).groupBy("user_id", "post_id")
                .agg(F.max((F.col("action") == "like").cast("int")).alias("liked"))
                .withColumn("user", _number("user_id")).withColumn("post", _number("post_id")), "seen")
    posts = kept(seen.groupBy("post_id", "post").agg(F.sum("liked").alias("likers")), "posts")
    likes = seen.where("liked = 1").select("user", "post", F.col("liked").cast("float").alias("liked"))
    if likes.isEmpty():
        segment_of, scores = spark.createDataFrame([], "user int, segment int"), spark.createDataFrame(
            [], "post int, scores array<double>")
    else:
        segment_of, scores = taste_segments(likes, segments)
    lists = kept(ranked_posts(posts, scores, segments), "lists")
    readers = (seen.groupBy("user_id", "user").agg(F.count("*").alias("n")).join(segment_of, "user", "left")
               .select("user_id", F.coalesce(F.col("segment") + 1, F.lit(0)).alias("segment"), "n"))
    places = readers.select("user_id", "segment", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") + wanted - 1))
                            .alias("place"))
    at = ["segment", "place"]
    offered = (places.where(F.col("place") < HEAD).join(F.broadcast(lists.where(F.col("place") < HEAD)), at)
               .unionByName(places.where(F.col("place") >= HEAD).join(lists.where(F.col("place") >= HEAD), at)))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    return (offered.join(seen.select("user_id", "post_id"), ["user_id", "post_id"], "left_anti")
            .withColumn("rank", rank).where(F.col("rank") <= wanted).select("user_id", "rank", "post_id", "score"))


def post_recommendations_job(spark: SparkSession, root: str) -> DataFrame:
    return post_recommendations(read_table(spark, root, "feed_actions"), run_dir(spark, "recommendations"))
