"""Quality classifier: logistic regression over hashed word n-grams, fitted by FTRL-proximal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.llm.groups import read_table
from lumen.llm.labelled import fit_in_task, fold
from lumen.llm.words import RunHasher, blocks, codes, mixed, run_starts

BITS = 20
SAMPLE_ROWS = 8_000
_KINDS = np.full(256, 1, np.uint8)          # letters and all bytes of non-ASCII characters
_KINDS[[0x20, *range(0x00, 0x20)]] = 0      # white space and control characters
_KINDS[ord("0"):ord("9") + 1] = 2
_KINDS[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = 3
_AGAIN, _NEXT = np.uint64(0x5851F42D4C957F2D), np.uint64(0xD1342543DE82EF95)


def ngram_features(texts, bits: int = BITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text: its distinct hashed one- and two-word features and their values.

    Runs of letters, digits and punctuation are words; case is folded.  A word that repeats the
    word before it counts as one common word "again", so that repetition is learnt as such.  A value
    is the share of the text's n-grams, damped by a square root.
    """
    hasher, table = RunHasher(), codes()
    for data, offsets in blocks(texts):
        starts = run_starts(_KINDS[data])
        words = hasher(table[data], starts)
        again = np.zeros(len(words), bool)
        again[1:] = words[1:] == words[:-1]
        words[again] = _AGAIN
        pairs = mixed(words[:-1] * _NEXT + words[1:])
        bounds = np.searchsorted(starts, offsets)
        for a, b in zip(bounds, bounds[1:]):
            grams = np.concatenate([words[a:b], pairs[a:max(a, b - 1)]]) >> np.uint64(64 - bits)
            terms, counts = np.unique(grams.astype(np.int64), return_counts=True)
            yield terms, np.sqrt(counts / max(1, len(grams)))


def fit_ftrl(texts: list[str], labels: list[int], bits: int = BITS, epochs: int = 3, alpha: float = 0.5,
             beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights (the last one is the intercept) after follow-the-regularised-leader updates."""
    size = (1 << bits) + 1
    z, n = np.zeros(size), np.zeros(size)
    rows = [(np.append(t, size - 1), np.append(v, 1.0)) for t, v in ngram_features(texts, bits)]
    order = np.random.default_rng(1)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            terms, values = rows[i]
            w = _weights(z[terms], n[terms], alpha, beta, l1, l2)
            slope = (_sigmoid(w @ values) - labels[i]) * values
            grown = n[terms] + slope**2
            z[terms] += slope - (np.sqrt(grown) - np.sqrt(n[terms])) / alpha * w
            n[terms] = grown
    return _weights(z, n, alpha, beta, l1, l2).astype(np.float32)


def _weights(z, n, alpha, beta, l1, l2):
    return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def quality_score(text: str, weights: np.ndarray) -> Column:
    """The chance that a text is good (0 to 1).

    A text without words (also null) gets the score of the intercept.
    """
    bits = (len(weights) - 1).bit_length() - 1

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([float(_sigmoid(weights[t] @ v + weights[-1])) for t, v in ngram_features(batch, bits)],
                            dtype=float)

    return score(text)


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Fit on at most ``rows`` documents whose ``labels.quality`` is known (1 good, 0 bad)."""
    model = fit_in_task(documents, labels, "quality", rows, lambda x, y: fit_ftrl(x, y).tobytes())
    return np.frombuffer(model, np.float32)


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels outside the held-out third of the documents."""
    return labels.where(fold("doc_id", 3) != 1)


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out of the fit."""
    documents = read_table(spark, folder, "documents")
    weights = fit_quality(documents, training_labels(read_table(spark, folder, "labels")))
    return documents.select("doc_id", quality_score("text", weights).alias("score")).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
