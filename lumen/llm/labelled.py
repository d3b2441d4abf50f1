"""A bounded sample of labelled texts to fit a classifier on, and running the fit inside one task."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def fit_in_task(documents: DataFrame, labels: DataFrame, target: str, rows: int,
                fit: Callable[[list[str], list[int]], bytes]) -> bytes:
    """Fit a model on the whole texts of at most ``rows`` labelled documents.

    The sample takes the smallest hashes of doc_id among labels that are not
    null, so it does not depend on partitioning.  Its size is the bound of
    what is broadcast, of what the fitting task holds, and of nothing else.
    """
    chosen = (labels.where(F.col(target).isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(target).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def train(batches):
        held = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "label": []}), *batches])
        held = held.sort_values(["doc_id", "text"], kind="stable")
        yield pd.DataFrame({"model": [fit(held["text"].tolist(), held["label"].astype(int).tolist())]})

    found = sample.coalesce(1).mapInPandas(train, "model binary").first()
    return bytes(found["model"]) if found else fit([], [])
