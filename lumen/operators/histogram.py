"""Shared-range histograms of a value per group.

The bin count follows the "auto" rule: the larger of Sturges'
``ceil(log2 n) + 1`` and the Freedman-Diaconis count
``ceil((hi - lo) / (2 IQR n^(-1/3)))`` (dropped when IQR is 0).  Range and
quartiles are scalar subqueries; the exact quartiles are looked up among the
ranked distinct values, so these never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumen.operators.ordering import exclusive_prefix_sums


def exact_quantiles(values: DataFrame, value: str, shares: list[float]) -> DataFrame:
    """One row, ``q`` (array): the quantile of each share, interpolated between neighbouring values."""
    counted = values.where(F.col(value).isNotNull()).groupBy(F.col(value).cast("double").alias("v")).agg(
        F.count("*").alias("n"))
    ranked = exclusive_prefix_sums(counted, ["v"], {"n": "n"})
    last = counted.agg(F.sum("n") - 1).scalar()

    def value_at(place):
        return F.max(F.when((F.col("n_before") <= place) & (place < F.col("n_before") + F.col("n")), F.col("v")))

    ends = [(value_at(F.floor(last * share)), value_at(F.ceil(last * share)), last * share % 1) for share in shares]
    return ranked.agg(F.array(*[low + part * (high - low) for low, high, part in ends]).alias("q"))


def shared_histogram(samples: DataFrame, value: str, group: str) -> DataFrame:
    """(group, bin, lower, users) over non-null ``value``; all groups share one set of bins."""
    v = F.col(value).cast("double")
    vals = samples.where(F.col(value).isNotNull())
    stats = vals.agg(F.min(v).alias("lo"), F.max(v).alias("hi"), F.count(v).alias("n")).withColumn(
        "q", exact_quantiles(vals, value, [0.25, 0.75]).scalar())
    n = F.col("n").cast("double")
    iqr = F.col("q")[1] - F.col("q")[0]
    sturges = F.ceil(F.log2(n)) + 1
    fd = F.when(iqr > 0, F.ceil((F.col("hi") - F.col("lo")) / (2 * iqr * F.pow(n, -1.0 / 3))))
    k = F.when(F.col("hi") == F.col("lo"), F.lit(1)) \
         .otherwise(F.greatest(sturges, F.coalesce(fd, sturges))).cast("int")
    params = stats.select(F.col("lo"), F.col("hi"), k.alias("k"))
    lo = params.select("lo").scalar()
    hi = params.select("hi").scalar()
    kk = params.select("k").scalar()
    width = (hi - lo) / kk
    raw_bin = F.floor(kk * (v - lo) / (hi - lo)) + 1
    bin_ = F.when(hi == lo, F.lit(1)).otherwise(F.least(raw_bin, kk)).cast("int")
    counted = vals.groupBy(F.col(group), bin_.alias("bin")).agg(F.count("*").alias("users"))
    return counted.select(group, "bin", (lo + (F.col("bin") - 1) * width).alias("lower"), "users")
