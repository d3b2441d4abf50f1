"""Exact document deduplication by recipes of content-defined chunks.

Each text is cut where its own bytes say so, hence equal texts are cut alike
wherever they are stored.  Its recipe is the list of its chunks' SHA-256
digests; no text leaves its task.  Over the distinct chunks it is verified how
few bytes of a digest tell them all apart, and documents are then compared by
their ordered lists of these short names.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.llm.groups import group_table, read_table, spread, stored

#: Whitespace runs other than one single space; replacing these by one space normalises a text.
UNEVEN_SPACE = re.compile(r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+")
WINDOW, BLOCK = 32, 1 << 20
_GEAR = np.random.default_rng(20240401).integers(1, 2**63, 256, dtype=np.uint64)


def cut(text: str, mean_bytes: int = 2048) -> Iterator[bytes]:
    """Cut a text (as UTF-8) after each character at which a rolling hash of the last 32 bytes is small.

    An empty text gives no chunk.  A cut never splits a character.
    """
    data, begin = text.encode(), 0
    for start in range(0, len(data), BLOCK):  # a very long text is hashed piece by piece
        values = np.frombuffer(data, np.uint8, min(BLOCK + WINDOW, len(data) - start), start)
        if len(values) <= WINDOW:
            break
        sums, width = _GEAR[values], 1
        while width < WINDOW:  # the hash of 2w bytes from those of w bytes
            sums[width:] += sums[:-width] << np.uint64(width)
            width *= 2
        ends = np.flatnonzero(sums[WINDOW - 1:-1] < np.uint64(2**64 // mean_bytes)) + WINDOW
        for end in (ends[(values[ends] & 0xC0) != 0x80] + start).tolist():
            yield data[begin:end]
            begin = end
    if data:
        yield data[begin:]


def recipes_of(documents: DataFrame) -> DataFrame:
    """doc_id, ``text_sha256`` of each text with every whitespace run as one space, and ``digests`` of its chunks."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, digests = [], []
            for text in batch["text"]:  # one text at a time, so that few copies are held
                whole = UNEVEN_SPACE.sub(" ", text.as_py() or "")
                names.append(hashlib.sha256(whole.encode()).hexdigest())
                digests.append([hashlib.sha256(chunk).digest() for chunk in cut(whole)])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(digests, pa.list_(pa.binary()))],
                ["doc_id", "text_sha256", "digests"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {kind}, text_sha256 string, digests array<binary>")


def verified_name_bytes(recipes: DataFrame, name_bytes: int = 8) -> int:
    """The shortest digest length, from ``name_bytes`` on by doubling, that names distinct chunks apart."""
    chunks = recipes.select(F.explode("digests").alias("digest")).distinct()
    while name_bytes < 32 and not (chunks.groupBy(F.substring("digest", 1, name_bytes)).count()
                                   .where("count > 1").isEmpty()):
        name_bytes *= 2
    return name_bytes


def find_exact_copies(documents: DataFrame, name_bytes: int = 8) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Texts are equal when identical after each whitespace run became one space;
    a null text counts as empty.  Returns doc_id, keep_id (smallest doc_id of
    the group), group_size, kept and text_sha256 (of the normalised text).
    Null ids come after all others; rows that repeat the smallest id all count
    as kept.  Other columns are ignored, and an empty table gives no rows.
    """
    # written once: the texts are not read again for each use of their recipes
    recipes = stored(recipes_of(documents), "recipes")
    width = verified_name_bytes(recipes, name_bytes)
    names = F.transform("digests", lambda x: F.hex(F.substring(x, 1, width)))
    recipes = recipes.select("doc_id", "text_sha256", F.array_join(names, "").alias("recipe"))
    found = spread(recipes, group_table(recipes, "recipe", "doc_id"), "recipe", "doc_id")
    return found.select("doc_id", F.col("least").alias("keep_id"), F.col("size").alias("group_size"),
                        F.col("doc_id").eqNullSafe(F.col("least")).alias("kept"), "text_sha256")


def exact_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents."""
    return find_exact_copies(read_table(spark, folder, "documents"))
