"""Near-duplicate documents: HyperMinHash signatures, bands, and exact comparison of shingle sets.

A register keeps the smallest hash among the shingles of its bucket, stored in
one byte: the number of its leading zeros and a few bits after them.  Documents
that agree on all registers of a band are candidates.  Their registers then
estimate each pair's similarity, corrected for compressed values that agree by
chance; plausible pairs form clusters, and inside a cluster the full shingle
sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.llm.groups import connected_components, group_table, read_table, spread, stored, whole_groups
from lumen.llm.words import SPACE, RunHasher, blocks, codes, mixed, run_starts

REGISTERS = 256
#: Chance that a pair exactly at the limit of similarity agrees on no band.
MISSED = 1e-4
MANTISSA = 4
EMPTY = np.uint8(0xFF)
#: Chance that the registers of two different smallest hashes agree: both have the
#: same number of leading zeros (1/3 in all) and the same mantissa.
CHANCE = 1 / 3 / 2**MANTISSA
#: Larger groups are compared in pairs of blocks of about this many documents.
BLOCK_ROWS = 1024


def band_width(percent: int) -> int:
    """Most registers that a band may have so that pairs ``percent`` % alike are missed with a chance of ``MISSED`` at most."""
    same = percent / 100 + (1 - percent / 100) * CHANCE
    return max(width for width in range(1, 17) if width == 1 or (1 - same**width) ** (REGISTERS // width) <= MISSED)


def shingle_sets(texts, words: int) -> Iterator[np.ndarray]:
    """Per text: sorted distinct 64-bit hashes of its ``words``-word shingles.

    Words are runs without white space, A-Z lower-cased.  A text with fewer
    words has one shingle, all of them; a text without words has none.
    """
    hasher, table = RunHasher(), codes()
    kinds = (~SPACE).astype(np.uint8)
    factors = [np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 2**64)) for k in range(words)]
    for data, offsets in blocks(texts):
        starts = run_starts(kinds[data])
        hashes = hasher(table[data], starts)
        padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
        shingles = mixed(sum(padded[k:k + len(hashes)] * f for k, f in enumerate(factors)))
        bounds = np.searchsorted(starts, offsets)
        for a, b in zip(bounds, bounds[1:]):
            if b - a >= words:
                yield np.unique(shingles[a:b - words + 1])
            elif b > a:
                yield mixed(sum(h * f for h, f in zip(hashes[a:b, None], factors)) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)


def registers(shingles: np.ndarray) -> np.ndarray:
    """Compressed smallest hash of each bucket; the first bits of a hash name its bucket."""
    out = np.full(REGISTERS, EMPTY)
    bits = REGISTERS.bit_length() - 1
    bucket = (shingles >> np.uint64(64 - bits)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))  # the set is sorted
    rest = (shingles[first] << np.uint64(bits)) | np.uint64(1)
    zeros = (64 - np.frexp((rest >> np.uint64(11)).astype(float))[1] - 11).astype(np.uint64)
    after = (rest << zeros << np.uint64(1)) >> np.uint64(64 - MANTISSA)
    out[bucket[first]] = (np.minimum(zeros, 14) << np.uint64(MANTISSA) | after).astype(np.uint8)
    return out


def plausible(left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Whether the registers of each pair of rows allow a similarity of ``percent`` %.

    The limit lies six standard errors below, so that no true link is lost to the estimate.
    """
    used = np.maximum(((left != EMPTY) | (right != EMPTY)).sum(1), 1)
    same = ((left == right) & (left != EMPTY)).sum(1)
    limit = percent / 100
    return (same / used - CHANCE) / (1 - CHANCE) >= limit - 6 * np.sqrt(limit * (1 - limit) / used)


def plausible_pairs(groups: np.ndarray, marks: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of plausible pairs of rows that have the same group; equal groups stand together."""
    starts = np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1))
    sizes = np.diff(np.append(starts, len(groups)))
    left = np.repeat(starts + sizes, sizes) - np.arange(len(groups)) - 1  # rows of the group that follow
    found = [(np.zeros(0, np.int64),) * 2]
    rows = np.arange(len(groups))
    for apart in range(1, int(sizes.max(initial=1))):
        rows = rows[left[rows] >= apart]
        good = rows[plausible(marks[rows], marks[rows + apart], percent)]
        found.append((good, good + apart))
    return tuple(np.concatenate(side) for side in zip(*found))


def common_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Exact size of the intersection of every two sets."""
    members = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, number, held_by = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held_by > 1
    keep = shared[number]
    members, number = members[keep], (np.cumsum(shared) - 1)[number[keep]]
    order = np.argsort(number, kind="stable")
    members, number = members[order], number[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    step = max(256, (64 << 20) // (4 * len(sets)))  # 64 MB of a table sets x shingles at a time
    for begin in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(number, [begin, begin + step])
        table = np.zeros((len(sets), number[b - 1] - begin + 1), np.float32)
        table[members[a:b], number[a:b] - begin] = 1
        out += table @ table.T
    return out.astype(np.int64)


def linked_pairs(texts: list[str], words: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the pairs of texts whose shingle sets are at least ``percent`` % alike."""
    sets = list(shingle_sets(texts, words))
    sizes, both = np.array([len(s) for s in sets]), common_sizes(sets)
    union = sizes[:, None] + sizes[None, :] - both
    return np.nonzero(np.triu(100 * both >= percent * union, 1))


def forest(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index that each of ``count`` nodes is linked with, directly or not."""
    label = np.arange(count)
    while True:
        before = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if (label == before).all():
            return label


def signatures(documents: DataFrame, words: int, width: int) -> DataFrame:
    """doc_id, n_shingles, ``content`` (128-bit sum of the set's hashes), ``marks`` (registers) and ``bands`` of ``width`` registers."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = np.array([pow(0x9FB21C651E98DF25, k + 1, 2**64) for k in range(width)], np.uint64)
        for batch in batches:
            sizes, content, marks, bands = [], [], [], []
            for found in shingle_sets(batch["text"].to_pylist(), words):
                own = registers(found)
                sizes.append(len(found))
                content.append(found.sum(dtype=np.uint64).tobytes()
                               + mixed(found + np.uint64(1)).sum(dtype=np.uint64).tobytes())
                marks.append(own.tobytes())
                own = own[:len(own) // width * width].reshape(-1, width)
                hashed = (own.astype(np.uint64) * factors).sum(1, dtype=np.uint64)
                hashed = mixed(hashed + np.arange(len(own), dtype=np.uint64))
                bands.append(hashed[(own != EMPTY).any(1)].view(np.int64))
            ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(content, pa.binary()), pa.array(marks, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *bands])))],
                ["doc_id", "n_shingles", "content", "marks", "bands"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, content binary, marks binary, bands array<long>")


def in_blocks(members: DataFrame, key: str, size: Column, block: int) -> DataFrame:
    """Members (key, doc_id) with ``part``: every two members of a key meet in some part.

    A part holds one block of a small key, or two blocks of a larger one.
    """
    blocks = F.ceil(size / block).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda x: F.struct(F.least(x, own).alias("low"),
                                                                            F.greatest(x, own).alias("high")))
    pairs = F.filter(pairs, lambda x: (x["low"] < x["high"]) | (blocks == 1))
    return members.select("doc_id", key, F.explode(pairs).alias("pair")).select(
        "doc_id", F.xxhash64(key, "pair.low", "pair.high").alias("part"))


def candidate_links(signed: DataFrame, percent: int, block: int = BLOCK_ROWS) -> DataFrame:
    """Links (a, b) that hold together the documents of each band that are plausibly alike."""
    bands = signed.select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = in_blocks(bands.join(shared, "band"), "band", F.col("n"), block)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ready in whole_groups(batches, "part"):
            marks = np.frombuffer(b"".join(ready["marks"]), np.uint8).reshape(len(ready), -1)
            a, b = plausible_pairs(ready["part"].to_numpy(np.int64), marks, percent)
            ids, label = ready["doc_id"].to_numpy(np.int64), forest(len(ready), a, b)
            yield pd.DataFrame({"a": ids, "b": ids[label]})[label != np.arange(len(ids))].drop_duplicates()

    return (members.join(signed.select("doc_id", "marks"), "doc_id").select("part", "doc_id", "marks")
            .repartition("part").sortWithinPartitions("part", "doc_id").mapInPandas(link, "a long, b long"))


def verified_links(documents: DataFrame, clusters: DataFrame, words: int, percent: int,
                   block: int = BLOCK_ROWS) -> DataFrame:
    """Links (a, b) that hold together what is truly alike inside each cluster (node, component)."""
    members = spread(clusters, group_table(clusters, "component", "node"), "component", "node")
    parts = in_blocks(members.withColumnRenamed("node", "doc_id"), "component", F.col("size"), block)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        ids = rows["doc_id"].to_numpy()
        label = forest(len(ids), *linked_pairs(rows["text"].tolist(), words, percent))
        tied = np.flatnonzero(label != np.arange(len(ids)))
        return pd.DataFrame({"a": ids[tied], "b": ids[label[tied]]})

    return (documents.select(F.col("doc_id").cast("long"), "text").join(parts, "doc_id")
            .groupBy("part").applyInPandas(compare, "a long, b long"))


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: n_shingles, component_id and whether it is the one that stays.

    Two documents are linked when their sets of distinct ``words``-word
    shingles are at least ``percent`` % alike; component_id is the smallest
    doc_id reachable over links.  Documents without words are linked with
    nothing.  Ids are expected to be unique; rows without an id keep a null
    component and stay.  Other columns are ignored.
    """
    signed = stored(signatures(documents, words, band_width(percent)), "signatures")
    with_words = signed.where("n_shingles > 0 and doc_id is not null")
    same = stored(group_table(with_words, "content", "doc_id"), "same-sets")
    heads = with_words.join(same.select("content", F.col("least").alias("doc_id")), ["content", "doc_id"])
    clusters = connected_components(candidate_links(heads, percent))
    found = connected_components(verified_links(documents, clusters, words, percent))
    groups = same.join(found.withColumnRenamed("node", "least"), "least", "left").select(
        "content", "salts", F.coalesce("component", "least").alias("component_id"))
    tied = spread(with_words.select("doc_id", "n_shingles", "content"), groups, "content", "doc_id")
    alone = signed.where("n_shingles = 0 or doc_id is null").withColumn("component_id", F.col("doc_id"))
    names = ["doc_id", "n_shingles", "component_id"]
    return tied.select(names).unionByName(alone.select(names)).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents: three-word shingles, 85 % alike."""
    return near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)
