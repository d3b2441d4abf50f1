"""Hard negatives of labelled embeddings by angular triangle filtering.

Every vector keeps its angles to a few reference directions.  By the triangle
inequality they bound the angle between any two vectors, hence, with the
norms, their inner product.  Vectors are stored in windows of similar angles;
exact integer products are computed only for the windows whose bounds overlap
the scores that are still asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumen.llm.groups import stored
from lumen.llm.vectors import in_whole_numbers, is_finite, matrix

DIRECTIONS = 16
WINDOW = 512
#: Searches sent to the tasks at once; more of them are searched block after block.
BLOCK = 16_384
GROUP = 1_024
#: Room for rounding: angles are kept in 32 bits, and an arc cosine near 0 is exact to 1e-7 only.
SLACK = 2e-6
_ENDLESS = 1 << 62


def angles(vectors: np.ndarray, norms: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of each vector to each unit direction; a zero vector counts as orthogonal to all."""
    cosines = vectors @ directions.T / np.where(norms > 0, norms, 1.0)[:, None]
    return np.arccos(np.clip(cosines, -1.0, 1.0)).astype(np.float32)


def score_bounds(norms: np.ndarray, own: np.ndarray, least_norm: float, most_norm: float, least: np.ndarray,
                 most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest inner product of vectors with any vector of a window.

    ``own`` holds the vectors' angles to the directions, ``least`` and
    ``most`` the window's range of each.
    """
    near = np.maximum(np.maximum(least - own, own - most).max(1), 0.0) - SLACK
    far = np.minimum(own + most, 2 * np.pi - own - least).min(1) + SLACK
    high, low = np.cos(np.clip(near, 0, np.pi)), np.cos(np.clip(far, 0, np.pi))
    high = norms * high * np.where(high > 0, most_norm, least_norm)
    low = norms * low * np.where(low > 0, least_norm, most_norm)
    room = 1.0 + 1e-9 * norms * most_norm
    return low - room, high + room


def products(a: np.ndarray, b: np.ndarray, largest: float) -> np.ndarray:
    """Exact integer products of rows; no sum on the way exceeds ``largest``."""
    exact = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    return (a.astype(exact) @ b.astype(exact).T).astype(np.int64)


@dataclass
class Searches:
    """What is asked for: per row a vector, its label, and the range of scores that count."""

    number: np.ndarray
    vec_id: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    norm: np.ndarray
    angles: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


class Best:
    """The ``keep`` best rows found so far for each search: higher scores first, then smaller ids."""

    def __init__(self, searches: Searches, keep: int) -> None:
        self.keep, self.new, self.waiting = keep, [], 0
        self.found = np.zeros((3, 0), np.int64)  # search, score, vec_id
        self.lowest = searches.lowest.copy()     # rises to the last score that still counts

    def add(self, search: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        self.new.append(np.stack([search, score, vec_id]))
        self.waiting += len(search)
        if self.waiting > self.found.shape[1]:
            self.settle()

    def settle(self) -> np.ndarray:
        found = np.concatenate([self.found, *self.new], 1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        last = found[:, place == self.keep - 1]
        self.lowest[last[0]] = last[1]
        self.found, self.new, self.waiting = found[:, place < self.keep], [], 0
        return self.found


def search_window(searches: Searches, best: Best, rows: dict[str, np.ndarray], same_label: bool) -> None:
    """Score one window of rows against the searches that it may answer."""
    label, norm, own = rows["label"], rows["norm"], rows["angles"]
    low, high = score_bounds(searches.norm, searches.angles, norm.min(), norm.max(), own.min(0), own.max(0))
    open_ = (high >= best.lowest) & (low <= searches.highest)
    if same_label:
        open_ &= np.isin(searches.label, label)
    elif label.min() == label.max():
        open_ &= searches.label != label[0]
    asked = np.flatnonzero(open_)
    for begin in range(0, len(asked), GROUP):
        group = asked[begin:begin + GROUP]
        score = products(searches.vector[group], rows["vector"], searches.norm[group].max() * norm.max() + 1)
        fits = (score >= best.lowest[group, None]) & (score <= searches.highest[group, None])
        fits &= (searches.label[group, None] == label) == same_label
        if same_label:
            fits &= searches.vec_id[group, None] != rows["vec_id"]
        i, j = np.nonzero(fits)
        if len(i):
            best.add(group[i], score[i, j], rows["vec_id"][j])


def best_rows(vectors: DataFrame, searches: DataFrame, keep: int, same_label: bool) -> DataFrame:
    """The ``keep`` best vectors (search, rank, vec_id, score) for each of the ``searches``.

    ``searches`` hold a unique ``search``, the columns of a vector, and
    ``lowest`` and ``highest``, the scores that count.  ``BLOCK`` of them at a
    time go to every task, so memory does not depend on their number.
    """
    spark = vectors.sparkSession
    blocks = -(-searches.count() // BLOCK) or 1
    searches = stored(searches.withColumn("block", F.pmod(F.xxhash64("search"), F.lit(blocks))), "searches")
    parts = []
    for block in range(blocks):
        table = searches.where(F.col("block") == block).toArrow()
        own = {name: table[name].to_numpy() for name in ("vec_id", "label", "norm", "lowest", "highest")}
        sent = spark.sparkContext.broadcast(Searches(
            number=table["search"].to_numpy(), vector=matrix(table["vector"]).astype(np.int32),
            angles=matrix(table["angles"]), **own))

        def find(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            best = Best(sent.value, keep)
            for batch in batches:
                rows = {name: batch[name].to_numpy() for name in ("vec_id", "label", "norm")}
                rows |= {"vector": matrix(batch["vector"]), "angles": matrix(batch["angles"])}
                for a in range(0, batch.num_rows, WINDOW):
                    search_window(sent.value, best, {k: v[a:a + WINDOW] for k, v in rows.items()}, same_label)
            search, score, vec_id = best.settle()
            yield pa.RecordBatch.from_arrays([pa.array(sent.value.number[search]), pa.array(vec_id), pa.array(score)],
                                             ["search", "vec_id", "score"])

        if len(table):
            parts.append(stored(vectors.mapInArrow(find, "search long, vec_id long, score long"), "found"))
    found = spark.createDataFrame([], "search long, vec_id long, score long")
    for part in parts:
        found = found.unionByName(part)
    order = Window.partitionBy("search").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def measured_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """Usable vectors in whole numbers with label, norm and angles, stored in windows of similar angles."""
    rows = embeddings.where(is_finite("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        in_whole_numbers("embedding", scale).alias("vector"))
    dims = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0), F.lit(dims) - F.size("vector"))))
    chosen = np.array([row["vector"] for row in rows.orderBy(F.xxhash64("vec_id"), "vector").limit(DIRECTIONS).collect()],
                      float).reshape(-1, dims)
    directions = np.eye(DIRECTIONS, dims)  # stands in where there are too few vectors
    directions[:len(chosen)] = chosen / np.maximum(np.linalg.norm(chosen, axis=1), 1.0)[:, None]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch["vector"]).astype(float)
            norm = np.linalg.norm(vectors, axis=1)
            flat = pa.array(angles(vectors, norm, directions).ravel())
            ends = pa.array(np.arange(0, len(flat) + 1, DIRECTIONS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(norm), pa.ListArray.from_arrays(ends, flat)],
                                             [*batch.schema.names, "norm", "angles"])

    kept = rows.mapInArrow(measure, "vec_id long, label long, vector array<int>, norm double, angles array<float>")
    least = F.array_min("angles")
    order = [F.col("label"), F.array_position("angles", least), least, F.col("vec_id")]
    return stored(kept.repartitionByRange(*order).sortWithinPartitions(*order), "measured-vectors")


def floor_percent(percent: int, score: str) -> str:
    """SQL for the floor of ``percent`` hundredths of a whole number."""
    return f"({percent} * {score} - pmod({percent} * {score}, 100)) div 100"


def mine_negatives(embeddings: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90, scale: int = 256) -> DataFrame:
    """Hard negatives of each anchor for each of its positives.

    A score is the inner product of two vectors whose components x count as
    ``floor(scale * x)``.  The positives of an anchor are the ``positives``
    other rows of its label with the highest scores; its negatives for one
    positive are the ``negatives`` rows of other labels with the highest scores
    from ``low`` to ``high`` percent of the positive's score.  Ties go to the
    smaller vec_id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.  Rows with a null id, label or vector, or with a component
    that is null or not finite, take no part; shorter vectors count as filled
    up with zeros.  Repeated rows are rows of their own, but one row for each
    id is an anchor.  Other columns are ignored; an empty table, an anchor without positives
    or a positive without negatives gives no rows.
    """
    vectors = measured_vectors(embeddings, scale)
    one = F.min(F.struct("label", "vector", "norm", "angles")).alias("row")
    anchors = stored(vectors.where(anchor).groupBy("vec_id").agg(one).select("vec_id", "row.*"), "anchors")
    near = best_rows(vectors, anchors.select("*", F.col("vec_id").alias("search"), F.lit(-_ENDLESS).alias("lowest"),
                                             F.lit(_ENDLESS).alias("highest")), positives, same_label=True)
    pairs = near.select(F.col("search").alias("anchor_id"), F.col("vec_id").alias("positive_id"),
                        F.col("score").alias("positive_score"))
    # written at once, so that the numbers given to the pairs are final
    pairs = stored(pairs.withColumn("search", F.monotonically_increasing_id()), "positives")
    asked = pairs.join(anchors, F.col("anchor_id") == F.col("vec_id")).selectExpr(
        "search", "vec_id", "label", "vector", "norm", "angles",
        f"-({floor_percent(-low, 'positive_score')}) as lowest", f"{floor_percent(high, 'positive_score')} as highest")
    found = best_rows(vectors, asked, negatives, same_label=False)
    return found.withColumnRenamed("vec_id", "negative_id").withColumnRenamed("score", "negative_score").join(
        pairs, "search").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
