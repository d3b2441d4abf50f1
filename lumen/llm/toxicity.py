"""Toxicity: a factorization machine over hashed terms.

Besides a weight, each term has a short vector; the product of two vectors is
what their joint presence adds.  An insult next to a mention of a group can so
weigh more than the two apart, which a sum of weights cannot express.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.llm.groups import read_table
from lumen.llm.labelled import fit_in_task, fold
from lumen.llm.words import RunHasher, blocks, codes, mixed

BITS, FACTORS = 18, 4
STEMS = (4, 5, 6)
SAMPLE_ROWS = 8_000
_LETTER = np.array([chr(c).isalpha() and c < 0x80 or c >= 0x80 for c in range(256)])


def term_features(texts, bits: int = BITS) -> Iterator[np.ndarray]:
    """Per text: the hashed terms that occur in it.

    Terms are the words (runs of letters, case folded) and their first 4, 5
    and 6 bytes, which stand for the stem of an inflected word.
    """
    hasher, table = RunHasher(), codes()
    for data, offsets in blocks(texts):
        letter = _LETTER[data]
        values = np.where(letter, table[data], np.uint64(0))
        starts = np.flatnonzero(letter & ~np.concatenate([[False], letter[:-1]]))
        ends = np.flatnonzero(letter & ~np.concatenate([letter[1:], [False]])) + 1
        terms = [hasher(values, starts)]
        for length in STEMS if len(starts) else ():
            cuts = np.stack([starts, np.minimum(starts + length, ends)], 1).ravel()
            terms.append(mixed(hasher(values, cuts)[::2] + np.uint64(length)))
        hashed = (np.stack(terms, 1) >> np.uint64(64 - bits)).astype(np.int64)
        bounds = np.searchsorted(starts, offsets)
        for a, b in zip(bounds, bounds[1:]):
            yield np.unique(hashed[a:b])


def surprise(found: np.ndarray, of: np.ndarray, share: np.ndarray) -> np.ndarray:
    """How many standard errors ``found`` out of ``of`` lies above ``share``, also for few texts (root of the deviance)."""
    share = np.clip(share, 1e-9, 1 - 1e-9)
    rest = of - found
    far = (found * np.log(np.maximum(found, 1e-9) / np.maximum(of * share, 1e-9))
           + rest * np.log(np.maximum(rest, 1e-9) / np.maximum(of * (1 - share), 1e-9)))
    return np.where(found > of * share, np.sqrt(2 * np.maximum(far, 0)), 0.0)


def toxic_together(rows: list[np.ndarray], toxic: np.ndarray, size: int, least_z: float,
                   most_terms: int = 2000) -> np.ndarray:
    """Terms of pairs that are toxic far more often together than either term is anyway.

    Looks at the ``most_terms`` terms held by most toxic texts but not by half of all texts.
    """
    terms = np.concatenate([np.zeros(0, np.int64), *rows])
    held_by = np.bincount(terms, minlength=size)
    toxic_by = np.bincount(terms, np.repeat(toxic.astype(float), [len(own) for own in rows]), size)
    terms = np.flatnonzero((toxic_by >= 5) & (held_by <= len(rows) / 2))
    terms = np.sort(terms[np.argsort(-toxic_by[terms], kind="stable")[:most_terms]])
    if not len(terms):
        return terms
    holds = np.zeros((len(rows), len(terms)), np.float32)
    for text, own in enumerate(rows):
        at = np.minimum(np.searchsorted(terms, own), len(terms) - 1)
        holds[text, at[terms[at] == own]] = 1
    share = toxic_by[terms] / held_by[terms]
    together, bad = (holds.T @ holds).astype(float), (holds[toxic].T @ holds[toxic]).astype(float)
    return terms[(surprise(bad, together, np.maximum(share[:, None], share)) >= least_z).any(1)]


class FactorizationMachine:
    """Logistic factorization machine; table rows are a weight and ``FACTORS`` factors per term."""

    def __init__(self, table: np.ndarray) -> None:
        self.table = table

    def margin(self, terms: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        rows = self.table[terms]
        total = rows[:, 1:].sum(0)
        pairs = 0.5 * (total @ total - (rows[:, 1:] ** 2).sum())
        return self.table[-1, 0] + rows[:, 0].sum() + pairs, rows, total

    def score(self, terms: np.ndarray) -> float:
        return float(1.0 / (1.0 + np.exp(-np.clip(self.margin(terms)[0], -35, 35))))

    @classmethod
    def fit(cls, texts: list[str], labels: list[int], bits: int = BITS, epochs: int = 5, rate: float = 0.1,
            decay: float = 1e-4,
            least_z: float = 5.0) -> FactorizationMachine:
        """Stochastic gradient steps whose size shrinks per parameter (AdaGrad).

        Only terms are learnt whose share of toxic texts lies far from the
        overall share (``least_z`` standard errors), or that are toxic
        together with another term: everyday words of a long text would
        otherwise outvote a single insult.
        """
        order = np.random.default_rng(2)
        size = (1 << bits) + 1
        rows = list(term_features(texts, bits))
        share = (sum(labels) + 0.5) / (len(labels) + 1)
        of = np.repeat(np.asarray(labels, float), [len(terms) for terms in rows])
        terms = np.concatenate([np.zeros(0, np.int64), *rows])
        held_by, toxic = np.bincount(terms, minlength=size), np.bincount(terms, of, size)
        learnt = np.abs(toxic - held_by * share) >= least_z * np.sqrt(np.maximum(held_by, 1) * share * (1 - share))
        # texts with a term that is toxic by itself say nothing about pairs
        clear = learnt & (toxic >= 0.8 * held_by)
        open_ = [i for i, terms in enumerate(rows) if not clear[terms].any()]
        learnt[toxic_together([rows[i] for i in open_], np.asarray(labels, bool)[open_], size, least_z)] = True
        rows = [terms[learnt[terms]] for terms in rows]
        table = np.zeros((size, 1 + FACTORS))
        table[learnt, 1:] = order.normal(0, 0.01, (learnt.sum(), FACTORS))
        seen = np.full(table.shape, 1.0)
        table[-1, 0] = np.log(share / (1 - share))
        model = cls(table)
        for _ in range(epochs):
            for i in order.permutation(len(rows)):
                terms = rows[i]
                margin, own, total = model.margin(terms)
                slope = 1.0 / (1.0 + np.exp(-np.clip(margin, -35, 35))) - labels[i]
                step = np.empty_like(own)
                step[:, 0] = slope
                step[:, 1:] = slope * (total - own[:, 1:])
                step += decay * own
                seen[terms] += step**2
                table[terms] = own - rate * step / np.sqrt(seen[terms])
        return cls(table.astype(np.float32))


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Fit on at most ``rows`` documents whose ``labels.toxic`` is known (1 toxic, 0 not)."""
    model = fit_in_task(documents, labels, "toxic", rows, lambda x, y: FactorizationMachine.fit(x, y).table.tobytes())
    return FactorizationMachine(np.frombuffer(model, np.float32).reshape(-1, 1 + FACTORS))


def score_toxicity(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """All rows and columns of ``documents`` with ``score``, the chance that a text is toxic (0 to 1).

    A text without letters (also null) gets the score of the intercept.
    """
    bits = (len(model.table) - 1).bit_length() - 1

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([model.score(t) for t in term_features(batch, bits)], dtype=float)

    return documents.withColumn("score", score("text"))


def document_toxicity_job(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out of the fit."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 4) != 2)
    return score_toxicity(documents.select("doc_id", "text"), fit_toxicity(documents, labels)).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
