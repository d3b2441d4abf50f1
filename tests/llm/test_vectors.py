"""Token counts, hard negatives and clusters against plain versions, on rows made up for these tests."""

import hashlib
import math
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lumen.llm import clusters, negatives, token_counts

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
VECTORS = "vec_id long, embedding array<float>, label int, score string, rank string, cluster string"


def test_token_counts_equal_the_library(spark, monkeypatch):
    rnd = random.Random(3)
    bits = ["the", "The ", " ", "  ", "\n", "\t", "'s", "'S", "don't", "ünï", "日本", "x" * 150, "12345", "...", "<|endoftext|>",
            "<|endof", "text|>", "\x1c", "\x85", " ", "՘", "\U0001d6a6", "\U000323b0", "é", "🙂", "inter", "national"]
    texts = ["".join(rnd.choices(bits, k=rnd.randint(0, 30))) for _ in range(3000)] + [None, "", "the " * 300_000]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    wanted = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    monkeypatch.setattr(token_counts, "MERGED_WORDS", 60_000)
    monkeypatch.setattr(token_counts, "BLOCK_CHARS", 5_000)
    counter = token_counts.TokenCounter(TOKENIZER)
    assert [n for block in token_counts.blocks_of(texts) for n in counter(block)] == wanted
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_bytes string, n_tokens string").repartition(3)
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(docs, TOKENIZER).collect()}
    assert found == {i: (len((t or "").encode()), n) for i, (t, n) in enumerate(zip(texts, wanted))}
    assert token_counts.count_tokens(docs.limit(0), TOKENIZER).count() == 0


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def made_up_vectors(dims=64, count=700):
    """Loose clusters, many copies of one vector, and odd vectors."""
    rnd = random.Random(8)
    centres = [[rnd.gauss(0, 0.1) for _ in range(dims)] for _ in range(12)]
    rows = []
    for i in range(count):
        centre = centres[0] if i % 3 == 0 else [c + rnd.gauss(0, 0.05) for c in rnd.choice(centres)]
        rows.append((i, centre, rnd.randrange(4)))
    odd = [None, [], [None] * dims, [math.nan] + [0.1] * (dims - 1), [math.inf] * dims, [0.0] * dims, [0.0] * dims,
           [-0.001] * dims, [0.1] * (dims - 1), [3e4] + [0.1] * (dims - 1), [-1e30] * dims]
    rows += [(count + i, v, 1) for i, v in enumerate(odd)]
    return rows + [(900, centres[1], None), rows[5], rows[5]]


def frame(spark, rows):
    return spark.createDataFrame([(*row, "x", None, "y") for row in rows], VECTORS).repartition(5)


def single(x):
    """The value that a 32-bit column holds."""
    import numpy as np
    return float(np.float32(x))


def whole(vector, scale):
    """Components in whole numbers, or None for a vector that takes no part."""
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(max(-2**22, min(2**22, scale * single(x)))) for x in vector]


@pytest.mark.parametrize("block", [16_384, 5])
def test_hard_negatives_equal_a_search_of_all_rows(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK", block)
    monkeypatch.setattr(negatives, "WINDOW", 16)
    rows = made_up_vectors()
    plain = [(i, whole(v, 256), label) for i, v, label in rows if whole(v, 256) is not None and label is not None]
    wanted = []
    for anchor, own, label in sorted({(i, tuple(v), l) for i, v, l in plain if i % 50 == 0}):
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, l) for i, v, l in plain)
        for high, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            fits = [(i, -s) for s, i, l in scored if l != label and 30 * -high <= 100 * -s <= 90 * -high]
            wanted += [(anchor, positive, k + 1, i, -high, s) for k, (i, s) in enumerate(fits[:10])]
    found = negatives.mine_negatives(frame(spark, rows), F.col("vec_id") % 50 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == sorted(wanted) and len(wanted) > 200


def test_no_window_within_the_bounds_is_skipped():
    import numpy as np
    rnd = np.random.default_rng(4)
    for _ in range(50):
        a, b = (rnd.integers(-40, 40, (30, 5)) + rnd.integers(-60, 60, (1, 5)) for _ in range(2))
        b = b[:rnd.integers(1, 8)]
        r = np.eye(3, 5)
        norms, others = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
        theirs = negatives.angles(b, others, r)
        low, high = negatives.score_bounds(norms, negatives.angles(a, norms, r), others.min(), others.max(),
                                           theirs.min(0), theirs.max(0))
        assert (low[:, None] <= a @ b.T).all() and (a @ b.T <= high[:, None]).all()


def test_clusters_equal_plain_rounds(spark):
    rows = made_up_vectors()
    kept = [(i, whole(v, 64)) for i, v, _ in rows if v is not None and len(v) == 64 and whole(v, 64) is not None]
    centres = [v for _, _, v in sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v, v) for i, v in kept)[:16]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(3):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centres = [[sum(x) // len(groups[k]) for x in zip(*groups[k])] if k in groups else c for k, c in enumerate(centres)]
    final = [(i, *nearest(v)[::-1]) for i, v in kept]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    per = {k: sum(d for _, c, d in final if c == k) for k in range(16)}
    wanted = [(i, c, d, per[c], sum(per.values()), names[c]) for i, c, d in final]
    assert sorted(map(tuple, clusters.cluster_vectors(frame(spark, rows)).collect())) == sorted(wanted)


def test_empty_and_few_vectors(spark):
    none, two = frame(spark, made_up_vectors()[:2]).limit(0), frame(spark, made_up_vectors()[1:3])
    assert clusters.cluster_vectors(none).count() == 0
    assert {r["distance"] for r in clusters.cluster_vectors(two).collect()} == {0}
    assert negatives.mine_negatives(none, F.col("vec_id") % 100 == 0).count() == 0
    assert negatives.mine_negatives(two, F.col("vec_id") % 100 == 0).count() == 0
