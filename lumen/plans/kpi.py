"""Daily product KPIs of the news feed.

Active users, actions per user, click-through rate, first-seen cohorts and
their retention, churn, stickiness (DAU / calendar-month MAU) and the
new / retained / gone life cycle, plus the morning report built from them.

All figures count calendar days in UTC.  Day filters are written as ranges on
the stored ``time`` column so they reach the parquet scan.  Exact distinct
counts first reduce the feed to distinct (user, day) pairs with map-side
partial aggregation, so a user with a huge share of the rows costs no more
than any other user after the first stage.
"""

from __future__ import annotations

import datetime as dt

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lumen.functions.columns import DAY, as_date, day_of, in_days, percent, ratio
from lumen.session import run_dir, utc_today
from lumen.sources.sinks import overwrite_partitions
from lumen.sources.tables import read_table

# Parameters of the sample month the bundled entry points report on.
MONTH_START = dt.date(2024, 4, 1)
MONTH_END = dt.date(2024, 4, 30)
REPORT_AS_OF = dt.date(2024, 5, 1)
LOOKBACK_DAYS = 30


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_actions")


def with_day(feed: DataFrame) -> DataFrame:
    return feed.withColumn("day", day_of("time"))


def active_user_days(feed: DataFrame, first: dt.date | None = None,
                     last: dt.date | None = None) -> DataFrame:
    """Distinct (user_id, day) pairs, optionally restricted to ``first .. last``."""
    rows = feed
    if first is not None and last is not None:
        rows = rows.where(in_days("time", first, last))
    elif last is not None:
        rows = rows.where(F.col("time") < F.lit(str(last + DAY)).cast("timestamp"))
    return rows.select("user_id", day_of("time").alias("day")).distinct()


def dau(feed: DataFrame, start, end) -> DataFrame:
    """Distinct feed users per day for the days ``start .. end`` that have rows."""
    start, end = as_date(start), as_date(end)
    return (active_user_days(feed, start, end)
            .groupBy("day").agg(F.count("*").alias("users")))


def approx_dau(feed: DataFrame, start, end, lg_k: int = 12) -> DataFrame:
    """Distinct users per day estimated with an HLL sketch (about 1.6 % error at lg_k 12).

    The sketch is exact for small days and the per-day sketches could be kept
    and merged (``hll_union_agg``) for weeks or months without rescanning.
    """
    start, end = as_date(start), as_date(end)
    return (feed.where(in_days("time", start, end))
            .groupBy(day_of("time").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("users_approx")))


def active_users_by_period(feed: DataFrame) -> DataFrame:
    """Distinct feed users per ISO week (period 'week', starting Monday) and per calendar month."""
    pairs = active_user_days(feed)
    stacked = pairs.select("user_id", F.explode(F.array(
        F.struct(F.lit("week").alias("period"), F.date_trunc("week", "day").cast("date").alias("start")),
        F.struct(F.lit("month").alias("period"), F.trunc("day", "month").alias("start")))).alias("p"))
    return (stacked.select("user_id", "p.period", "p.start").distinct()
            .groupBy(F.col("period"), F.col("start").alias("period_start"))
            .agg(F.count("*").alias("users")))


def events_per_user(feed: DataFrame, day) -> DataFrame:
    """Feed actions per user on one day (repeated rows each count)."""
    day = as_date(day)
    return (feed.where(in_days("time", day, day))
            .groupBy("user_id").agg(F.count("*").alias("events")))


def events_per_dau(feed: DataFrame, day) -> DataFrame:
    """One row: the day's actions, its active users and their ratio."""
    day = as_date(day)
    return (feed.where(in_days("time", day, day))
            .agg(F.count("*").alias("events"), F.count_distinct("user_id").alias("dau"))
            .select(F.lit(day).alias("day"), "events", "dau",
                    ratio("events", "dau").alias("events_per_dau")))


def daily_ctr(feed: DataFrame, as_of, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Likes, views, CTR in percent and mean user id per day over the ``days`` before ``as_of``."""
    as_of = as_date(as_of)
    first, last = as_of - dt.timedelta(days=days), as_of - DAY
    return (feed.where(in_days("time", first, last))
            .groupBy(day_of("time").alias("day"))
            .agg(F.count_if(F.col("action") == "like").alias("likes"),
                 F.count_if(F.col("action") == "view").alias("views"),
                 F.avg("user_id").alias("avg_user_id"))
            .select("day", "likes", "views", percent("likes", "views").alias("ctr_pct"),
                    "avg_user_id"))


def first_seen(feed: DataFrame) -> DataFrame:
    """Each user's first active day over the whole table."""
    return feed.groupBy("user_id").agg(day_of(F.min("time")).alias("cohort_day"))


def cohort_retention(feed: DataFrame, cohort_day, end) -> DataFrame:
    """Active users of the first-seen cohort of ``cohort_day`` per day up to ``end``."""
    cohort_day, end = as_date(cohort_day), as_date(end)
    cohort = first_seen(feed).where(F.col("cohort_day") == F.lit(cohort_day)).select("user_id")
    return (active_user_days(feed, cohort_day, end)
            .join(cohort, "user_id", "left_semi")
            .groupBy("day").agg(F.count("*").alias("users")))


def churn_rate(series: DataFrame) -> DataFrame:
    """One row: greatest and least cohort size and ``(1 - min/max) * 100``."""
    return (series.agg(F.max("users").alias("max_users"), F.min("users").alias("min_users"))
            .select("max_users", "min_users",
                    ((1 - ratio("min_users", "max_users")) * 100).alias("churn_pct")))


def stickiness(feed: DataFrame, start, end) -> DataFrame:
    """DAU as a share of the calendar month's distinct users (within ``start .. end``)."""
    start, end = as_date(start), as_date(end)
    pairs = active_user_days(feed, start, end).withColumn("month", F.trunc("day", "month"))
    daily = pairs.groupBy("day", "month").agg(F.count("*").alias("dau"))
    monthly = pairs.groupBy("month").agg(F.count_distinct("user_id").alias("mau"))
    return (daily.join(monthly, "month")
            .select("day", "dau", "mau", percent("dau", "mau").alias("stickiness_pct")))


def _lifecycle_rows(pairs: DataFrame, end: dt.date) -> DataFrame:
    """(user_id, day, status) rows from distinct active (user, day) pairs.

    One window pass per user gives the previous and next active day; each
    active day emits its own status and, when the user is absent the next
    day (up to ``end``), a 'gone' row for that next day.
    """
    w = Window.partitionBy("user_id").orderBy("day")
    prev_day, next_day = F.lag("day").over(w), F.lead("day").over(w)
    marked = pairs.select("user_id", "day", prev_day.alias("prev_day"), next_day.alias("next_day"))
    status = F.when(F.col("prev_day") == F.date_sub("day", 1), F.lit("retained")).otherwise(F.lit("new"))
    gone = ((F.col("next_day").isNull() | (F.col("next_day") != F.date_add("day", 1)))
            & (F.date_add("day", 1) <= F.lit(end)))
    events = F.array(F.struct(F.col("day").alias("d"), status.alias("s")),
                     F.when(gone, F.struct(F.date_add("day", 1).alias("d"), F.lit("gone").alias("s"))))
    rows = marked.select("user_id", F.explode(events).alias("e")).where(F.col("e").isNotNull())
    return rows.select("user_id", F.col("e.d").alias("day"), F.col("e.s").alias("status"))


def user_lifecycle(feed: DataFrame, end) -> DataFrame:
    """Per day: users new (not active the day before), retained, and gone (negative)."""
    end = as_date(end)
    rows = _lifecycle_rows(active_user_days(feed, last=end), end)
    counts = rows.groupBy("day", "status").agg(F.count("*").alias("n"))
    return counts.select("day", "status",
                         F.when(F.col("status") == "gone", -F.col("n")).otherwise(F.col("n"))
                          .cast("bigint").alias("users"))


def approx_user_lifecycle(feed: DataFrame, end, lg_k: int = 18) -> DataFrame:
    """Life-cycle counts from one theta sketch of users per day.

    No (user, day) pairs are shuffled: each day is summarised by a sketch of at
    most 2**lg_k entries, and new / retained / gone come from set differences
    and intersections of consecutive days' sketches.  Sketches are exact while
    a day has fewer than 2**lg_k users.  Beyond that the standard error of a
    count is sqrt(users of both days / count / 2**lg_k): 0.7 % where a tenth of
    the users change, with the default and 2 MB a day.
    """
    end = as_date(end)
    days = (feed.where(F.col("time") < F.lit(str(end + DAY)).cast("timestamp"))
            .groupBy(day_of("time").alias("day"))
            .agg(F.theta_sketch_agg("user_id", lg_k).alias("sk")))
    prev = days.select(F.date_add("day", 1).alias("day"), F.col("sk").alias("prev_sk"))
    both = days.join(prev, "day", "full").where(F.col("day") <= F.lit(end))
    est = F.theta_sketch_estimate
    new = F.when(F.col("prev_sk").isNull(), est("sk")) \
           .otherwise(est(F.theta_difference("sk", "prev_sk")))
    retained = F.when(F.col("prev_sk").isNull() | F.col("sk").isNull(), F.lit(0)) \
                .otherwise(est(F.theta_intersection("sk", "prev_sk")))
    gone = F.when(F.col("sk").isNull(), est("prev_sk")) \
            .otherwise(est(F.theta_difference("prev_sk", "sk")))
    long = both.select("day", F.stack(F.lit(3), F.lit("new"), new.cast("bigint"),
                                      F.lit("retained"), retained.cast("bigint"),
                                      F.lit("gone"), (-gone).cast("bigint")).alias("status", "users"))
    return long.where(F.col("users").isNotNull() & (F.col("users") != 0))


def net_users_by_day(lifecycle: DataFrame) -> DataFrame:
    """Net change per day: new + retained - gone."""
    return lifecycle.groupBy("day").agg(F.sum("users").cast("bigint").alias("net_users"))


def cohort_matrix(feed: DataFrame) -> DataFrame:
    """Retention of every first-seen daily cohort on every later active day."""
    pairs = active_user_days(feed)
    w = Window.partitionBy("user_id")
    with_cohort = pairs.withColumn("cohort_day", F.min("day").over(w))
    cells = with_cohort.groupBy("cohort_day", "day").agg(F.count("*").alias("users"))
    sizes = (cells.where(F.col("day") == F.col("cohort_day"))
             .select("cohort_day", F.col("users").alias("cohort_size")))
    return (cells.join(sizes, "cohort_day")
            .select("cohort_day", "day", "users", "cohort_size",
                    ratio("users", "cohort_size").alias("retention")))


def retention_by_source(feed: DataFrame) -> DataFrame:
    """Retention of every first-seen daily cohort split by acquisition source.

    A user's source is the one on their first row (earliest ``time``; among
    rows at that time the smallest non-null source).  One row per (cohort
    day, source, later active day): users active that day, the cohort's size
    and their ratio.  Rows are first reduced to one per (user, day, source)
    by a hash aggregate with map-side combine; the per-user window then holds
    at most one row per active day and source of the user, and the rows it
    returns stay partitioned by user for the per-(user, day) step.
    """
    per_source = with_day(feed).groupBy("user_id", "day", "source").agg(F.min("time").alias("time"))
    first_row = F.struct(F.col("time"), F.col("source").isNull().alias("no_source"), F.col("source"))
    first = F.min(first_row).over(Window.partitionBy("user_id"))
    tagged = (per_source.select("user_id", "day", first.alias("first"))
              .groupBy("user_id", "day")
              .agg(day_of(F.first("first.time")).alias("cohort_day"),
                   F.first("first.source").alias("source")))
    cells = tagged.groupBy("cohort_day", "source", "day").agg(F.count("*").alias("users"))
    # one row per (cohort, source, day): bounded by days x days x sources
    size = F.max(F.when(F.col("day") == F.col("cohort_day"), F.col("users"))) \
        .over(Window.partitionBy("cohort_day", "source"))
    return (cells.withColumn("cohort_size", size)
            .select("cohort_day", "source", "day", F.datediff("day", "cohort_day").alias("day_number"),
                    "users", "cohort_size", ratio("users", "cohort_size").alias("retention")))


def _report_message(ctr, dau_, churn, actions) -> F.Column:
    return F.format_string(
        "Feed report for %s: CTR %s, DAU %s, monthly churn %s, actions per user %s",
        F.date_format(F.col("report_date"), "yyyy-MM-dd"),
        F.coalesce(F.format_string("%.3f%%", ctr), F.lit("n/a")),
        dau_.cast("string"),
        F.coalesce(F.format_string("%.2f%%", churn), F.lit("n/a")),
        F.coalesce(F.format_string("%.0f", actions), F.lit("n/a")))


def daily_kpi_report(feed: DataFrame, as_of=None) -> DataFrame:
    """One row for yesterday: CTR, DAU, churn of the cohort of ``as_of - 30``, actions per DAU and text."""
    as_of = as_date(as_of) if as_of is not None else utc_today()
    yesterday = as_of - DAY
    cohort_day = as_of - dt.timedelta(days=LOOKBACK_DAYS)
    day_stats = (feed.where(in_days("time", yesterday, yesterday))
                 .agg(F.count_if(F.col("action") == "like").alias("likes"),
                      F.count_if(F.col("action") == "view").alias("views"),
                      F.count("*").alias("rows"),
                      F.count_distinct("user_id").alias("dau")))
    churn = churn_rate(cohort_retention(feed, cohort_day, yesterday))
    churn_pct = churn.select("churn_pct").scalar()
    out = day_stats.select(
        F.lit(yesterday).alias("report_date"),
        percent("likes", "views").alias("ctr"),
        F.col("dau").cast("bigint").alias("dau"),
        churn_pct.alias("churn_pct"),
        ratio("rows", "dau").alias("actions_per_dau"))
    return out.withColumn("message", _report_message(F.col("ctr"), F.col("dau"),
                                                     F.col("churn_pct"), F.col("actions_per_dau")))


def kpi_report_history(feed: DataFrame, first_as_of, last_as_of) -> DataFrame:
    """The morning report's figures for every ``as_of`` in ``first_as_of .. last_as_of``.

    Computed set-wise in one plan: daily figures by day, and every report's
    churn from the cohort matrix (cohort ``r - 29`` for report date ``r``).
    """
    first, last = as_date(first_as_of) - DAY, as_date(last_as_of) - DAY
    spark = feed.sparkSession
    dates = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("report_date"))
    daily = (feed.where(in_days("time", first, last))
             .groupBy(day_of("time").alias("report_date"))
             .agg(F.count_if(F.col("action") == "like").alias("likes"),
                  F.count_if(F.col("action") == "view").alias("views"),
                  F.count("*").alias("rows"),
                  F.count_distinct("user_id").alias("dau")))
    offset = LOOKBACK_DAYS - 1
    churn = (cohort_matrix(feed)
             .withColumn("report_date", F.date_add("cohort_day", offset))
             .where((F.col("day") <= F.col("report_date"))
                    & F.col("report_date").between(F.lit(first), F.lit(last)))
             .groupBy("report_date")
             .agg(F.max("users").alias("max_users"), F.min("users").alias("min_users")))
    return (dates.join(daily, "report_date", "left").join(churn, "report_date", "left")
            .select("report_date",
                    percent("likes", "views").alias("ctr"),
                    F.coalesce(F.col("dau"), F.lit(0)).cast("bigint").alias("dau"),
                    ((1 - ratio("min_users", "max_users")) * 100).alias("churn_pct"),
                    ratio("rows", "dau").alias("actions_per_dau")))


def report_series(feed: DataFrame, as_of) -> DataFrame:
    """Long (metric, day, value) table of the four daily report charts."""
    as_of = as_date(as_of)
    first, last = as_of - dt.timedelta(days=LOOKBACK_DAYS), as_of - DAY
    ctr = daily_ctr(feed, as_of).select(F.lit("ctr").alias("metric"), "day",
                                        F.col("ctr_pct").alias("value"))
    cohort = cohort_retention(feed, first, last).select(
        F.lit("cohort_users").alias("metric"), "day", F.col("users").cast("double").alias("value"))
    sticky = stickiness(feed, first, last).select(
        F.lit("stickiness").alias("metric"), "day", F.col("stickiness_pct").alias("value"))
    net = (net_users_by_day(user_lifecycle(feed, last)).where(F.col("day") >= F.lit(first))
           .select(F.lit("net_users").alias("metric"), "day",
                   F.col("net_users").cast("double").alias("value")))
    return (ctr.unionByName(cohort).unionByName(sticky).unionByName(net)
            .where(F.col("value").isNotNull()))


def write_report_history(feed: DataFrame, table: str, first_as_of, last_as_of) -> DataFrame:
    """Write one report row per day into ``table`` (partitioned by report_date).

    Days already present are left untouched and not recomputed, so a stopped
    backfill resumes at the first day without a row.  Returns the table.
    """
    spark = feed.sparkSession
    first, last = as_date(first_as_of), as_date(last_as_of)
    try:
        present = {r[0] for r in spark.read.parquet(table).select("report_date").distinct().collect()}
    except AnalysisException:
        present = set()
    # report dates are bounded by the calendar range requested
    missing = [d for d in (first + dt.timedelta(days=i) for i in range((last - first).days + 1))
               if d - DAY not in present]
    if missing:
        rows = kpi_report_history(feed, missing[0], missing[-1]) \
            .where(F.col("report_date").isin([d - DAY for d in missing]))
        overwrite_partitions(rows, table, ["report_date"])
    return spark.read.parquet(table)


@dataclass
class DailyReport:
    """The morning report row and the series behind its charts."""
    report: DataFrame
    series: DataFrame


def daily_report(feed: DataFrame, as_of=None) -> DailyReport:
    as_of = as_date(as_of) if as_of is not None else utc_today()
    return DailyReport(daily_kpi_report(feed, as_of), report_series(feed, as_of))


# ---- entry points over a folder of tables ---------------------------------

def dau_job(spark: SparkSession, root: str, start=MONTH_START, end=MONTH_END) -> DataFrame:
    return dau(_feed(spark, root), start, end)


def active_users_by_period_job(spark: SparkSession, root: str) -> DataFrame:
    return active_users_by_period(_feed(spark, root))


def approx_dau_job(spark: SparkSession, root: str, start=MONTH_START, end=MONTH_END) -> DataFrame:
    return approx_dau(_feed(spark, root), start, end)


def events_per_user_job(spark: SparkSession, root: str, day=MONTH_END) -> DataFrame:
    return events_per_user(_feed(spark, root), day)


def events_per_dau_job(spark: SparkSession, root: str, day=MONTH_END) -> DataFrame:
    return events_per_dau(_feed(spark, root), day)


def daily_ctr_job(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    return daily_ctr(_feed(spark, root), as_of)


def cohort_retention_job(spark: SparkSession, root: str, cohort_day=MONTH_START,
                         end=MONTH_END) -> DataFrame:
    return cohort_retention(_feed(spark, root), cohort_day, end)


def churn_rate_job(spark: SparkSession, root: str, cohort_day=MONTH_START,
                   end=MONTH_END) -> DataFrame:
    return churn_rate(cohort_retention(_feed(spark, root), cohort_day, end))


def stickiness_job(spark: SparkSession, root: str, start=MONTH_START, end=MONTH_END) -> DataFrame:
    return stickiness(_feed(spark, root), start, end)


def user_lifecycle_job(spark: SparkSession, root: str, end=MONTH_END) -> DataFrame:
    return user_lifecycle(_feed(spark, root), end)


def approx_user_lifecycle_job(spark: SparkSession, root: str, end=MONTH_END) -> DataFrame:
    return approx_user_lifecycle(_feed(spark, root), end)


def net_users_by_day_job(spark: SparkSession, root: str, end=MONTH_END) -> DataFrame:
    return net_users_by_day(user_lifecycle(_feed(spark, root), end))


def cohort_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_matrix(_feed(spark, root))


def retention_by_source_job(spark: SparkSession, root: str) -> DataFrame:
    return retention_by_source(_feed(spark, root))


def daily_kpi_report_job(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    return daily_kpi_report(_feed(spark, root), as_of)


def kpi_report_history_job(spark: SparkSession, root: str, first_as_of=MONTH_START + DAY,
                           last_as_of=REPORT_AS_OF) -> DataFrame:
    feed = _feed(spark, root)
    names = kpi_report_history(feed, first_as_of, last_as_of).columns
    return write_report_history(feed, run_dir(spark, "report-history"), first_as_of, last_as_of).select(names)


def report_series_job(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    return report_series(_feed(spark, root), as_of)
