"""Clean a corpus in stages, each written as a table before the next one reads it.

    run(spark, folder)   # folder holds documents, labels and benchmark

Every stage takes (spark, documents, folder) and returns the documents that
stay, with their columns unchanged; the last one returns their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.llm.exact import find_exact_copies
from lumen.llm.groups import read_table, stored
from lumen.llm.leaks import find_leaks
from lumen.llm.near import near_duplicates
from lumen.llm.pieces import encode_pieces
from lumen.llm.quality import fit_quality, quality_score


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, fitted on the labelled ones, finds more likely bad than good."""
    weights = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score("text", weights) >= 0.5)


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of equal texts."""
    return _without(docs, find_exact_copies(docs).where("not kept"))


def one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near duplicates (five-word shingles, 80 % alike)."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark text."""
    return _without(docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, ids and decoded text of each document that is left."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    # the ids are written first, so that the join is planned by their real size
    return docs.join(stored(dropped.select(F.col("doc_id")).distinct(), "dropped"), "doc_id", "left_anti").select(docs.columns)


STAGES = [
    ("quality", good_quality),
    ("exact copies", one_of_equal_texts),
    ("near duplicates", one_of_similar_texts),
    ("benchmark leaks", without_benchmark),
    ("piece ids", piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
