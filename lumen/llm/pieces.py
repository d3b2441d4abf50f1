"""SentencePiece encoding and decoding of whole texts."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.llm.chunk_table import ChunkTable, slices
from lumen.llm.groups import read_table

MARK = "▁"
_MARKED = re.compile(" +[^ ]*")


def marked_words(text: str) -> list[str]:
    """A text's words, each with the blanks before it; the library puts one blank before a text."""
    return _MARKED.findall(" " + text.replace(MARK, " ")) if text else []


def piece_table(processor) -> ChunkTable:
    """Chunk table of a model with a blank before each text and no piece that goes on after a word's end."""
    names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    if any(MARK in name.lstrip(MARK) for name in names):
        raise ValueError("this model has pieces that reach over a blank; its words cannot be encoded apart")
    blank = [processor.piece_to_id(MARK)]

    def encode(words: list[str]) -> list[list[int]]:
        # the library adds one blank itself; a lone blank would be an empty text to it
        ids = processor.encode([word[1:] for word in words], num_threads=1)
        return [blank if word == " " else own for word, own in zip(words, ids)]

    return ChunkTable(marked_words, encode)


def encode_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ``ids`` of the whole text and ``decoded``, the text that these ids give back.

    No begin or end ids, no sampling.  A null text counts as empty and has no
    ids.  Other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_file=model_file)
        table = piece_table(processor)
        for batch in batches:
            for part in slices(batch.num_rows):
                rows = batch.slice(part.start, part.stop - part.start)
                flat, bounds = table([text or "" for text in rows["text"].to_pylist()])
                decoded = [processor.decode(flat[a:b].tolist()) for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(flat)),
                     pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>, decoded string")


def encoded_pieces_job(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(read_table(spark, folder, "documents"), model_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
