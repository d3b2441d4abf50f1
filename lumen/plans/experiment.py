"""Experiment analysis: comparing feed CTR between experiment groups.

Per (group, user) likes, views and CTR over the experiment week are the unit
of analysis.  From them: group summaries, a shared-range CTR histogram,
Welch's t-test, the Mann-Whitney U test, the share of (A, B) user pairs where
A has the higher CTR (exact, and estimated from random pairs), CTR smoothed
toward the group's global CTR, CTR of salted MD5 hash buckets, and a Poisson
bootstrap of each group's global CTR with its percentile interval.

The per-user table is one aggregation keyed by (group, user) with partial
aggregation; every test then reduces it to a few rows on the executors.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.functions.columns import as_date, in_days, md5_bucket, ratio
from lumen.operators.histogram import shared_histogram
from lumen.operators.resampling import poisson_bootstrap_ratio, sampled_pair_share
from lumen.operators.two_sample import mann_whitney_u, pair_dominance, welch_t_test
from lumen.session import run_dir
from lumen.sources.tables import read_table

# Parameters of the sample experiment the bundled entry points analyse.
WEEK_START = dt.date(2024, 4, 8)
WEEK_END = dt.date(2024, 4, 14)
GROUP_A, GROUP_B = 1, 2
SALT = "exp_mess_1"
BUCKETS = 50
ALPHA = 5.0
REPLICATES = 2000
SAMPLED_PAIRS = 10_000
SEED = 42


def user_ctr(feed: DataFrame, first=WEEK_START, last=WEEK_END,
             groups=(GROUP_A, GROUP_B)) -> DataFrame:
    """(exp_group, user_id, likes, views, ctr) over ``first .. last`` for ``groups``."""
    first, last = as_date(first), as_date(last)
    return (feed.where(in_days("time", first, last) & F.col("exp_group").isin(*groups))
            .groupBy("exp_group", "user_id")
            .agg(F.count_if(F.col("action") == "like").alias("likes"),
                 F.count_if(F.col("action") == "view").alias("views"))
            .withColumn("ctr", ratio("likes", "views")))


def group_summary(users: DataFrame) -> DataFrame:
    """Per group: users, likes, views, global CTR, mean / sample variance / count of user CTR."""
    return (users.groupBy("exp_group")
            .agg(F.count("*").alias("users"), F.sum("likes").alias("likes"),
                 F.sum("views").alias("views"), F.avg("ctr").alias("mean_ctr"),
                 F.var_samp("ctr").alias("var_ctr"), F.count("ctr").alias("n_ctr"))
            .select("exp_group", "users", "likes", "views", ratio("likes", "views").alias("global_ctr"),
                    "mean_ctr", "var_ctr", "n_ctr"))


def ctr_histogram(users: DataFrame) -> DataFrame:
    return shared_histogram(users, "ctr", "exp_group")


def welch(users: DataFrame, metric: str = "ctr", a=GROUP_A, b=GROUP_B) -> DataFrame:
    return welch_t_test(users, metric, "exp_group", a, b)


def mann_whitney(users: DataFrame, metric: str = "ctr", a=GROUP_A, b=GROUP_B) -> DataFrame:
    return mann_whitney_u(users, metric, "exp_group", a, b)


def prob_a_beats_b(users: DataFrame, metric: str = "ctr", a=GROUP_A, b=GROUP_B) -> DataFrame:
    return pair_dominance(users, metric, "exp_group", a, b).select("pairs", "wins", "ties", "share")


def prob_a_beats_b_sampled(users: DataFrame, pairs: int = SAMPLED_PAIRS, seed: int = SEED,
                           metric: str = "ctr", a=GROUP_A, b=GROUP_B) -> DataFrame:
    return sampled_pair_share(users, metric, "exp_group", ["user_id"], a, b, pairs, seed)


def smoothed_ctr(users: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """``(likes + alpha * global_ctr) / (views + alpha)`` with the group's global CTR."""
    glob = (users.groupBy("exp_group")
            .agg(ratio(F.sum("likes"), F.sum("views")).alias("global_ctr")))
    # one row per experiment group: a bounded side
    j = users.join(F.broadcast(glob), "exp_group")
    s = (F.col("likes") + F.lit(alpha) * F.col("global_ctr")) / (F.col("views") + F.lit(alpha))
    return j.select("exp_group", "user_id", "likes", "views", s.alias("smoothed_ctr"))


def bucket_of(user_id: str, salt: str = SALT, n: int = BUCKETS) -> F.Column:
    """``int(md5('<user_id>-<salt>'), 16) % n``."""
    return md5_bucket(F.concat(F.col(user_id).cast("string"), F.lit("-" + salt)), n)


def bucket_assign(feed: DataFrame, salt: str = SALT, n: int = BUCKETS) -> DataFrame:
    """Every feed user's hash bucket and the experiment group of their latest row."""
    latest = F.max_by("exp_group", F.struct("time", "exp_group"))
    return (feed.groupBy("user_id").agg(latest.alias("exp_group"))
            .select("user_id", "exp_group", bucket_of("user_id", salt, n).alias("bucket")))


def bucket_ctr(users: DataFrame, salt: str = SALT, n: int = BUCKETS) -> DataFrame:
    """Per (group, bucket): users, likes, views and the bucket's CTR."""
    return (users.withColumn("bucket", bucket_of("user_id", salt, n))
            .groupBy("exp_group", "bucket")
            .agg(F.count("*").alias("users"), F.sum("likes").alias("likes"),
                 F.sum("views").alias("views"))
            .withColumn("bucket_ctr", ratio("likes", "views")))


def poisson_bootstrap_ctr(users: DataFrame, replicates: int = REPLICATES, seed: int = SEED,
                          a=GROUP_A, b=GROUP_B) -> DataFrame:
    """Per replicate: global CTR of group a and b under Poisson(1) user weights, and b - a."""
    boot = poisson_bootstrap_ratio(users.where(F.col("exp_group").isin(a, b)), "exp_group",
                                   "likes", "views", replicates, seed)
    wide = boot.groupBy("replicate").agg(
        F.max(F.when(F.col("exp_group") == a, F.col("value"))).alias("ctr_1"),
        F.max(F.when(F.col("exp_group") == b, F.col("value"))).alias("ctr_2"))
    return wide.select("replicate", "ctr_1", "ctr_2", (F.col("ctr_2") - F.col("ctr_1")).alias("diff"))


def bootstrap_interval(boot: DataFrame) -> DataFrame:
    """2.5 / 50 / 97.5 percentiles of the replicate differences and the share above 0."""
    q = F.percentile("diff", F.array(F.lit(0.025), F.lit(0.5), F.lit(0.975)))
    return (boot.agg(q.alias("q"), F.avg(F.when(F.col("diff") > 0, 1.0).otherwise(0.0)).alias("share_positive"))
            .select(F.col("q")[0].alias("p025"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p975"), "share_positive"))


def _test_row(df: DataFrame, test: str, metric: str, statistic: str) -> DataFrame:
    p = F.col("p_value") if "p_value" in df.columns else F.lit(None).cast("double")
    return df.select(F.lit(test).alias("test"), F.lit(metric).alias("metric"),
                     F.col(statistic).cast("double").alias("statistic"), p.alias("p_value"),
                     F.col("n_a").cast("bigint").alias("n_a"), F.col("n_b").cast("bigint").alias("n_b"))


@dataclass
class ExperimentReport:
    tests: DataFrame
    bootstrap: DataFrame
    histogram: DataFrame


def experiment_analysis(users: DataFrame, a=GROUP_A, b=GROUP_B, alpha: float = ALPHA,
                        salt: str = SALT, n_buckets: int = BUCKETS) -> DataFrame:
    """One row per (test, metric): Welch on ctr / smoothed / bucket CTR, Mann-Whitney on
    ctr / bucket CTR, and pair dominance on ctr."""
    smooth = smoothed_ctr(users, alpha)
    buckets = bucket_ctr(users, salt, n_buckets)
    prob = pair_dominance(users, "ctr", "exp_group", a, b)
    parts = [
        _test_row(welch_t_test(users, "ctr", "exp_group", a, b), "welch", "ctr", "statistic"),
        _test_row(welch_t_test(smooth, "smoothed_ctr", "exp_group", a, b), "welch", "smoothed_ctr", "statistic"),
        _test_row(welch_t_test(buckets, "bucket_ctr", "exp_group", a, b), "welch", "bucket_ctr", "statistic"),
        _test_row(mann_whitney_u(users, "ctr", "exp_group", a, b), "mannwhitney", "ctr", "u_a"),
        _test_row(mann_whitney_u(buckets, "bucket_ctr", "exp_group", a, b), "mannwhitney", "bucket_ctr", "u_a"),
        _test_row(prob, "prob_a_gt_b", "ctr", "share"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def experiment_report(feed: DataFrame, path: str, first=WEEK_START, last=WEEK_END, a=GROUP_A, b=GROUP_B,
                      replicates: int = REPLICATES, seed: int = SEED) -> ExperimentReport:
    """Write the test table and its side tables (bootstrap replicates, CTR histogram) below ``path``.

    The feed is read once: all parts start from the stored per-user table.
    """
    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return feed.sparkSession.read.parquet(f"{path}/{name}")

    users = stored(user_ctr(feed, first, last, (a, b)), "users")
    return ExperimentReport(stored(experiment_analysis(users, a, b), "tests"),
                            stored(poisson_bootstrap_ctr(users, replicates, seed, a, b), "bootstrap"),
                            stored(ctr_histogram(users), "histogram"))


# ---- entry points over a folder of tables ---------------------------------

def _users(spark: SparkSession, root: str) -> DataFrame:
    return user_ctr(read_table(spark, root, "feed_actions"))


def ab_user_ctr_job(spark: SparkSession, root: str) -> DataFrame:
    return _users(spark, root)


def ab_group_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return group_summary(_users(spark, root))


def ab_ctr_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return ctr_histogram(_users(spark, root))


def welch_ttest_job(spark: SparkSession, root: str) -> DataFrame:
    return welch(_users(spark, root))


def mann_whitney_test_job(spark: SparkSession, root: str) -> DataFrame:
    return mann_whitney(_users(spark, root))


def prob_a_beats_b_job(spark: SparkSession, root: str) -> DataFrame:
    return prob_a_beats_b(_users(spark, root))


def prob_a_beats_b_sampled_job(spark: SparkSession, root: str) -> DataFrame:
    return prob_a_beats_b_sampled(_users(spark, root))


def smoothed_ctr_job(spark: SparkSession, root: str) -> DataFrame:
    return smoothed_ctr(_users(spark, root))


def bucket_ctr_job(spark: SparkSession, root: str) -> DataFrame:
    return bucket_ctr(_users(spark, root))


def ab_bucket_assign_job(spark: SparkSession, root: str) -> DataFrame:
    return bucket_assign(read_table(spark, root, "feed_actions"))


def poisson_bootstrap_ctr_job(spark: SparkSession, root: str) -> DataFrame:
    return poisson_bootstrap_ctr(_users(spark, root))


def bootstrap_ctr_interval_job(spark: SparkSession, root: str) -> DataFrame:
    return bootstrap_interval(poisson_bootstrap_ctr(_users(spark, root)))


def experiment_analysis_job(spark: SparkSession, root: str) -> DataFrame:
    return experiment_report(read_table(spark, root, "feed_actions"), run_dir(spark, "experiment")).tests
