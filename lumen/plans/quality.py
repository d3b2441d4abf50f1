"""Data-quality audits of the feed's demographic columns.

The profile attributes copied onto every feed row drift: a user can show
two os values, os has spelling variants ('android', 'IOS ') and nulls, and
ages include impossible values.  These audits count such rows per day so a
team can watch the copies before they reach the cubes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.functions.columns import day_of
from lumen.sources.tables import read_table

# Canonical spellings of the os column.
CANONICAL_OS = ("Android", "iOS")
AGE_RANGE = (10, 100)


def os_value_audit(feed: DataFrame) -> DataFrame:
    """Per day: rows, rows with null / non-canonical os, rows with impossible age, users with 2+ os values."""
    rows = feed.select("user_id", "os", "age", day_of("time").alias("day"))
    per_user = (rows.where(F.col("os").isNotNull()).groupBy("day", "user_id")
                .agg(F.count_distinct("os").alias("n_os")))
    multi = per_user.groupBy("day").agg(F.count_if(F.col("n_os") > 1).alias("users_multi_os"))
    odd_os = F.col("os").isNotNull() & ~F.col("os").isin(*CANONICAL_OS)
    bad_age = F.col("age").isNotNull() & ~F.col("age").between(*AGE_RANGE)
    daily = rows.groupBy("day").agg(
        F.count("*").alias("rows"), F.count_if(F.col("os").isNull()).alias("rows_null_os"),
        F.count_if(odd_os).alias("rows_variant_os"), F.count_if(bad_age).alias("rows_bad_age"))
    return (daily.join(multi, "day", "left")
            .select("day", "rows", "rows_null_os", "rows_variant_os", "rows_bad_age",
                    F.coalesce("users_multi_os", F.lit(0)).cast("bigint").alias("users_multi_os")))


def os_value_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return os_value_audit(read_table(spark, root, "feed_actions"))
