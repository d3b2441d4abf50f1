"""Two-sample comparisons over a long (group, value) frame.

Every test reduces the samples to a few aggregate rows on the executors:
moments for Welch's t-test, and per-distinct-value counts with global running
counts for the rank tests, so no sample is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumen.functions.stats import normal_p_value, t_test_p_value
from lumen.operators.ordering import exclusive_prefix_sums


def _null_double():
    return F.lit(None).cast("double")


def welch_t_test(samples: DataFrame, value: str, group: str, a, b) -> DataFrame:
    """One row: n_a, n_b, mean_a, mean_b, statistic (t), df, p_value (two-sided).

    Null statistic and p-value if a sample has fewer than two values or both
    variances are zero.
    """
    v = F.col(value)
    in_a = (F.col(group) == F.lit(a)) & v.isNotNull()
    in_b = (F.col(group) == F.lit(b)) & v.isNotNull()
    m = samples.agg(
        F.count_if(in_a).alias("n_a"), F.count_if(in_b).alias("n_b"),
        F.avg(F.when(in_a, v)).alias("mean_a"), F.avg(F.when(in_b, v)).alias("mean_b"),
        F.var_samp(F.when(in_a, v)).alias("var_a"), F.var_samp(F.when(in_b, v)).alias("var_b"),
    )
    qa = F.col("var_a") / F.col("n_a")
    qb = F.col("var_b") / F.col("n_b")
    se2 = qa + qb
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & (se2 > 0)
    t = F.when(ok, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(se2)).otherwise(_null_double())
    dof = F.when(ok, se2 * se2 / (qa * qa / (F.col("n_a") - 1) + qb * qb / (F.col("n_b") - 1))) \
           .otherwise(_null_double())
    out = m.select("n_a", "n_b", "mean_a", "mean_b", t.alias("statistic"), dof.alias("df"))
    return out.withColumn("p_value", t_test_p_value(F.col("statistic"), F.col("df")))


def value_counts(samples: DataFrame, value: str, group: str, a, b) -> DataFrame:
    """Distinct non-null values with their count in sample a and in sample b."""
    v = F.col(value)
    return (samples.where(v.isNotNull() & F.col(group).isin(a, b))
            .groupBy(v.cast("double").alias("value"))
            .agg(F.count_if(F.col(group) == F.lit(a)).alias("c_a"),
                 F.count_if(F.col(group) == F.lit(b)).alias("c_b")))


def rank_counts(samples: DataFrame, value: str, group: str, a, b) -> DataFrame:
    """Value counts with ``c_a_before``/``c_b_before``: sample members below each value."""
    vc = value_counts(samples, value, group, a, b)
    return exclusive_prefix_sums(vc, ["value"], {"c_a": "c_a", "c_b": "c_b"})


def mann_whitney_u(samples: DataFrame, value: str, group: str, a, b) -> DataFrame:
    """One row: n_a, n_b, u_a (rank sum of a minus n_a(n_a+1)/2), p_value.

    Ties get mid-ranks; the two-sided p-value uses the normal approximation
    with tie-corrected variance and a 0.5 continuity correction, capped at 1.
    """
    rc = rank_counts(samples, value, group, a, b)
    t = (F.col("c_a") + F.col("c_b")).cast("double")  # its cube passes 64 bits from about two million ties on
    mid_rank = F.col("c_a_before") + F.col("c_b_before") + (t + 1) / 2.0
    s = rc.agg(F.coalesce(F.sum("c_a"), F.lit(0)).alias("n_a"),
               F.coalesce(F.sum("c_b"), F.lit(0)).alias("n_b"),
               F.sum(F.col("c_a") * mid_rank).alias("rank_sum_a"),
               F.coalesce(F.sum(t * t * t - t), F.lit(0.0)).alias("tie_term"))
    n_a, n_b = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    n = n_a + n_b
    ok = (F.col("n_a") > 0) & (F.col("n_b") > 0)
    u_a = F.when(ok, F.col("rank_sum_a") - n_a * (n_a + 1) / 2).otherwise(_null_double())
    var = n_a * n_b / 12.0 * ((n + 1) - F.col("tie_term") / (n * (n - 1)))
    z = F.when(ok & (var > 0), (F.abs(u_a - n_a * n_b / 2) - 0.5) / F.sqrt(var))
    out = s.select("n_a", "n_b", u_a.alias("u_a"), z.alias("_z"))
    p = F.when(F.col("_z").isNotNull(), normal_p_value(F.col("_z"))) \
         .when(F.col("u_a").isNotNull(), F.lit(1.0))
    return out.withColumn("p_value", p).drop("_z")


def pair_dominance(samples: DataFrame, value: str, group: str, a, b) -> DataFrame:
    """One row over all (a, b) pairs: pairs, wins (a > b), ties, share = wins / pairs, n_a, n_b."""
    rc = rank_counts(samples, value, group, a, b)
    s = rc.agg(F.coalesce(F.sum("c_a"), F.lit(0)).alias("n_a"),
               F.coalesce(F.sum("c_b"), F.lit(0)).alias("n_b"),
               F.coalesce(F.sum(F.col("c_a") * F.col("c_b_before")), F.lit(0)).alias("wins"),
               F.coalesce(F.sum(F.col("c_a") * F.col("c_b")), F.lit(0)).alias("ties"))
    pairs = (F.col("n_a") * F.col("n_b")).cast("bigint")
    return s.select(pairs.alias("pairs"), F.col("wins").cast("bigint").alias("wins"),
                    F.col("ties").cast("bigint").alias("ties"),
                    F.try_divide(F.col("wins").cast("double"), pairs.cast("double")).alias("share"),
                    F.col("n_a").cast("bigint").alias("n_a"), F.col("n_b").cast("bigint").alias("n_b"))
