"""Token ids of a corpus as compressed shards, in the order of doc_id, with random access to documents.

The files are Parquet; a row is one shard of about two million ids:
``part`` and ``start`` (its place: number of the range of documents, and ids before it in that range),
``doc_ids`` and ``ends`` (each document's end in ``symbols``), ``symbols`` (16-bit, little-endian),
``rules`` (pairs of 32-bit symbols), ``rounds`` and ``lengths`` (ids behind each new symbol).
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Collection, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.llm.chunk_table import HashedChunkTable, slices
from lumen.llm.groups import read_table
from lumen.llm.repair import Grammar, compress
from lumen.session import shared_dir

SHARD_IDS = 2_000_000
FORMAT = ("part int, start long, n_ids long, doc_ids array<long>, ends array<long>, symbols binary, "
          "rules binary, rounds array<long>, lengths array<long>")
#: First bytes of characters that are surely no white space: of others, some beginning with C2, E1, E2 or E3 are.
_SOLID = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
#: Visible ASCII characters that are neither letter nor digit.
_MARKS = np.array([0x21 <= b <= 0x7E and not chr(b).isalnum() for b in range(256)])
#: Pairs of bytes (as one number) that end with an ASCII letter or digit, or are a Latin, Greek or Cyrillic letter.
_WORD_ENDS = np.tile([b < 0x80 and chr(b).isalnum() for b in range(256)], 256)
_WORD_ENDS[[int.from_bytes(chr(c).encode()) for c in range(0xC0, 0x530) if chr(c).isalpha()]] = True
#: Byte-level vocabularies write a byte as its Latin-1 character if that is visible, else as the next one from 256 on.
_HIDDEN = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD)]
_BYTE_NAMES = {b: 256 + i for i, b in enumerate(_HIDDEN)}


@lru_cache(maxsize=1)
def token_table(tokenizer_file: str) -> HashedChunkTable:
    """Chunk table of a byte-level BPE tokenizer, shared by all tasks of a worker process.

    The tokenizer always cuts before a blank or line end that a word follows, after such a line end, and between a word
    and a punctuation mark, so a word is the same chunk whatever follows it.  A text with the name of a special token, which
    counts as that token, is one chunk.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(tokenizer_file)
    names = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    special = re.compile("|".join(map(re.escape, names)).encode() or rb"(?!)")

    def starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        begins, solid = np.zeros(len(data) + 1, bool), _SOLID[data[1:]]
        line_ends = (data[:-1] == 0x0A) & solid
        begins[:-2] = (data[:-1] == 0x20) & solid | line_ends
        begins[offsets[1:] - 1] = False  # what follows belongs to the next text
        begins[1:-1] |= line_ends
        marks = np.flatnonzero(_MARKS[data[1:]]) + 1
        begins[marks] |= _WORD_ENDS[data[marks - 2].astype(np.uint16) << 8 | data[marks - 1]]
        for name in special.finditer(data):
            text = np.searchsorted(offsets, name.start(), "right")
            begins[offsets[text - 1]:offsets[text]] = False
        begins[offsets] = True
        return np.flatnonzero(begins[:-1])

    model, blank = tokenizer.model, chr(_BYTE_NAMES[0x20])

    def encode(chunks: list[str]) -> list[list[int]]:
        # letters after one blank at most are one word to the tokenizer: its model can take them without the steps before
        out: list[list[int] | None] = []
        for chunk in chunks:
            if chunk.removeprefix(" ").isalpha():
                name = (chunk.replace(" ", blank) if chunk.isascii()
                        else chunk.encode().decode("latin-1").translate(_BYTE_NAMES))
                out.append([token.id for token in model.tokenize(name)])
            else:
                out.append(None)
        rest = [chunk for chunk, ids in zip(chunks, out) if ids is None]
        others = iter(tokenizer.encode_batch_fast(rest, add_special_tokens=False))
        return [next(others).ids if ids is None else ids for ids in out]

    return HashedChunkTable(starts, encode)


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                      vocabulary: int = 50_257, shard_ids: int = SHARD_IDS) -> None:
    """Encode every whole text, append ``end_id``, and write compressed shards to ``path``.

    Null texts count as empty and give the end id alone.  Documents are in
    ascending order of doc_id over all files (nulls first, equal ids by text).
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, start = token_table(tokenizer_file), TaskContext.get().partitionId(), 0
        held, docs, size = [], [], 0

        def shard() -> pa.RecordBatch:
            ends = np.cumsum([len(ids) for ids in held])
            grammar, row, row_ends = compress(np.concatenate(held), ends, vocabulary)
            return pa.RecordBatch.from_pylist([{
                "part": part, "start": start, "n_ids": size, "doc_ids": docs, "ends": row_ends.tolist(),
                "symbols": row.astype("<u2").tobytes(), "rules": grammar.rules.astype("<u4").tobytes(),
                "rounds": grammar.rounds.tolist(), "lengths": grammar.sizes[vocabulary:].tolist()}], schema)

        for batch in batches:
            for few in slices(batch.num_rows, 1024):
                rows = batch.slice(few.start, few.stop - few.start)
                flat, bounds = table([text or "" for text in rows["text"].to_pylist()])
                for doc, a, b in zip(rows["doc_id"].to_pylist(), bounds, bounds[1:]):
                    held.append(np.append(flat[a:b], end_id))
                    docs.append(doc)
                    size += b - a + 1
                    if size >= shard_ids:
                        yield shard()
                        start, held, docs, size = start + size, [], [], 0
        if held:
            yield shard()

    longs = pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", longs),
                        ("ends", longs), ("symbols", pa.binary()), ("rules", pa.binary()), ("rounds", longs),
                        ("lengths", longs)])
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, FORMAT).write.parquet(path)


def shard_documents(row: dict, wanted: set[int] | None = None) -> tuple[list[int | None], np.ndarray, list[np.ndarray]]:
    """Documents of a shard, the place in it where their ids begin, and their ids.

    If ``wanted`` names documents, only the symbols of these are decoded: the
    stored lengths tell how many ids stand before them.
    """
    rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
    grammar = Grammar(row["first"], rules, np.array(row["rounds"], np.int64))
    symbols, ends = np.frombuffer(row["symbols"], "<u2"), np.array([0, *row["ends"]], np.int64)
    sizes = np.concatenate([np.ones(row["first"], np.int64), np.array(row["lengths"], np.int64)])[symbols]
    begins = np.concatenate([[0], np.cumsum(sizes)])[ends]
    chosen = np.array([wanted is None or doc in wanted for doc in row["doc_ids"]])
    ids = grammar.expand(symbols[np.repeat(chosen, np.diff(ends))])
    own = np.split(ids, np.cumsum(np.diff(begins)[chosen])[:-1])
    return [doc for doc, use in zip(row["doc_ids"], chosen) if use], begins[:-1][chosen], own


def read_token_files(spark: SparkSession, path: str, vocabulary: int = 50_257,
                     doc_ids: Collection[int] | None = None) -> DataFrame:
    """doc_id, ``start`` (ids of all documents before it) and ``ids`` (little-endian, 32-bit) from the files.

    With ``doc_ids``, only these documents are decoded, and shards without any of them are skipped.
    """
    wanted = None if doc_ids is None else set(doc_ids)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                docs, starts, found = shard_documents(row | {"first": vocabulary}, wanted)
                for few in slices(len(docs), 4096):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["part"]] * len(docs[few]), pa.int32()), pa.array(docs[few], pa.int64()),
                         pa.array(row["start"] + starts[few]),
                         pa.array([ids.astype("<u4").tobytes() for ids in found[few]])],
                        ["part", "doc_id", "in_part", "ids"])

    shards = spark.read.schema(FORMAT).parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))  # a row for each range of documents
    before = parts.select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    if wanted is not None:
        shards = shards.where(F.arrays_overlap("doc_ids", F.lit(sorted(wanted)).cast("array<long>")))
    found = shards.mapInArrow(documents, "part int, doc_id long, in_part long, ids binary")
    return found.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("in_part")).alias("start"), "ids")


def token_files_job(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents' ids as compressed shards, then list what the files hold."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = f"{shared_dir(spark)}/llm/tokens-{uuid.uuid4().hex}"
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
