"""Checks of an experiment's split before its results are read.

Groups should be equally large and alike in who is in them.  Users are reduced
to one row each; what is compared afterwards are counts per group and value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.functions.columns import as_date, in_days
from lumen.functions.stats import chi_square_p_value
from lumen.plans.experiment import WEEK_END, WEEK_START
from lumen.sources.tables import read_table

TRAITS = ("gender", "country", "os", "source")


def _value(trait: str, numeric: bool):
    """A user's value of a trait: the smallest one, whatever its case and edge spaces."""
    value = F.min(trait).cast("string") if numeric else F.min(F.lower(F.trim(trait)))
    return value.alias(trait)


def chi_square(cells: DataFrame) -> DataFrame:
    """Per check: users, statistic and degrees of freedom from counts ``n`` per (check_name, exp_group, value).

    One value alone is compared with equally large groups, several with
    independence of group and value.  Cells that are not listed count as 0.
    """
    check = Window.partitionBy("check_name")
    total = F.sum("n").over(check)
    in_group = F.sum("n").over(Window.partitionBy("check_name", "exp_group"))
    of_value = F.sum("n").over(Window.partitionBy("check_name", "value"))
    groups = F.size(F.collect_set("exp_group").over(check))
    expected = F.when(F.col("check_name") == "users", total / groups).otherwise(in_group * of_value / total)
    off = (F.col("n") - F.col("expected")) ** 2 / F.col("expected")
    width = F.count_distinct("exp_group") - 1
    found = cells.withColumn("expected", expected).groupBy("check_name").agg(
        F.sum("n").alias("users"), width.alias("width"), (F.count_distinct("value") - 1).alias("height"),
        # an empty cell adds what was expected there
        (F.sum(off) + F.sum("n") - F.sum("expected")).alias("chi2"))
    df = F.when(F.col("check_name") == "users", F.col("width")).otherwise(F.col("width") * F.col("height")).cast("int")
    return found.select("check_name", "users", F.when(df > 0, F.greatest("chi2", F.lit(0.0))).alias("chi2"), df.alias("df"))


def experiment_split_check(feed: DataFrame, first: str | dt.date = WEEK_START, last: str | dt.date = WEEK_END,
                           traits: tuple[str, ...] = TRAITS) -> DataFrame:
    """One row for the sizes of the groups and one for each trait: chi-square test over distinct users.

    Users seen in several groups are left out and counted as
    ``mixed_users``.  A user without any value of a trait is left out of its
    check.  Statistic and p-value are null where only one group or value
    occurs, and a check without users has 0 users.
    """
    numeric = {name for name, kind in feed.dtypes if kind != "string"}
    users = (feed.where(in_days("time", as_date(first), as_date(last))).groupBy("user_id")
             .agg(F.min("exp_group").alias("exp_group"), F.max("exp_group").alias("other"),
                  *[_value(t, t in numeric) for t in traits]))
    values = F.array(F.struct(F.lit("users").alias("check_name"), F.lit("").alias("value")),
                     *[F.struct(F.lit(t).alias("check_name"), F.col(t).alias("value")) for t in traits])
    mixed = ~F.col("exp_group").eqNullSafe(F.col("other"))
    # one pass over the users: mixed ones are kept as a check of their own until they are counted
    cells = (users.withColumn("values", F.when(mixed, F.array(F.struct(F.lit("mixed").alias("check_name"),
                                                                       F.lit("").alias("value")))).otherwise(values))
             .select(F.when(~mixed, F.col("exp_group")).alias("exp_group"), F.inline("values")).where("value is not null")
             .groupBy("check_name", "exp_group", "value").agg(F.count("*").alias("n")))
    names = feed.sparkSession.createDataFrame([(n,) for n in ("users", *traits)], "check_name string")
    tested = chi_square(cells.where("check_name <> 'mixed'")).withColumn("p_value", chi_square_p_value("chi2", "df"))
    count = cells.where("check_name = 'mixed'").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).select("n").scalar()
    return names.join(tested, "check_name", "left").select(
        "check_name", F.coalesce("users", F.lit(0)).alias("users"), "chi2", F.coalesce("df", F.lit(0)).alias("df"),
        "p_value", count.alias("mixed_users"))


def experiment_split_check_job(spark: SparkSession, root: str) -> DataFrame:
    return experiment_split_check(read_table(spark, root, "feed_actions"))
