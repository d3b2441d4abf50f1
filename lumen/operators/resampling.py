"""Poisson bootstrap of a ratio of sums, and seeded pair sampling.

Bootstrap: each unit gets a Poisson(1) weight in every replicate.  Units with
equal values share one draw, since the weights of n of them add up to a
Poisson(n) number; their count, not the number of units, decides the work.
Each such group of units draws from a generator of its own, seeded by its
values, so results do not depend on partitioning or retries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumen.functions.columns import hash_uniform, ratio
from lumen.operators.ordering import with_positions


def poisson_bootstrap_ratio(units: DataFrame, group: str, num: str, den: str, replicates: int, seed: int) -> DataFrame:
    """(replicate, group, value = sum(w * num) / sum(w * den)) for replicates 1 .. ``replicates``.

    ``num`` and ``den`` are whole numbers, null counts as 0; there should be few groups.
    """
    whole = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(name) for c, name in ((num, "_num"), (den, "_den"))]
    equal = (units.select(F.col(group), *whole).groupBy(group, "_num", "_den").agg(F.count("*").alias("_n"))
             .withColumn("_draw", F.xxhash64(F.lit(seed), F.col(group), "_num", "_den")))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict = {}
        for batch in batches:
            for key, a, b, n, own in batch.itertuples(index=False):
                weights = np.random.default_rng(own % 2**64).poisson(n, replicates)
                found = sums.setdefault(key, np.zeros((2, replicates), np.int64))
                found[0] += weights * a
                found[1] += weights * b
        for key, (a, b) in sums.items():
            yield pd.DataFrame({"replicate": np.arange(1, replicates + 1), group: key, "_wn": a, "_wd": b})

    kind = units.schema[group].dataType.simpleString()
    sums = (equal.mapInPandas(draw, f"replicate int, `{group}` {kind}, _wn bigint, _wd bigint")
            .groupBy("replicate", group).agg(F.sum("_wn").alias("_wn"), F.sum("_wd").alias("_wd")))
    return sums.select("replicate", group, ratio("_wn", "_wd").alias("value"))


def sampled_pair_share(samples: DataFrame, value: str, group: str, unit_ids: list[str], a, b,
                       pairs: int, seed: int) -> DataFrame:
    """Share of ``pairs`` random (a, b) pairs with value_a > value_b.

    Each side is numbered 0 .. n-1 in a seeded hash order with distributed
    running counts; every draw picks a number per side from a hashed uniform.
    The draws (``pairs`` rows) are the only broadcast side.
    """
    v = F.col(value)
    spark = samples.sparkSession

    def side(g, tag):
        s = samples.where((F.col(group) == F.lit(g)) & v.isNotNull())
        key = F.xxhash64(F.lit(seed), F.lit(tag), *[F.col(c) for c in unit_ids])
        pos = with_positions(s.select(v.alias(f"v_{tag}"), *unit_ids), key, f"pos_{tag}",
                             tie_break=unit_ids)
        return pos.select(f"v_{tag}", f"pos_{tag}"), s.agg(F.count("*")).scalar()

    side_a, n_a = side(a, "a")
    side_b, n_b = side(b, "b")
    draws = spark.range(pairs).select(
        F.col("id").alias("draw"),
        F.floor(hash_uniform(F.lit(seed), F.lit("draw_a"), F.col("id")) * n_a).alias("pos_a"),
        F.floor(hash_uniform(F.lit(seed), F.lit("draw_b"), F.col("id")) * n_b).alias("pos_b"))
    with_a = side_a.join(F.broadcast(draws), "pos_a")
    both = side_b.join(F.broadcast(with_a), "pos_b")
    return both.agg(F.lit(pairs).cast("bigint").alias("pairs_drawn"),
                    (F.count_if(F.col("v_a") > F.col("v_b")) / F.lit(float(pairs))).alias("share"))
