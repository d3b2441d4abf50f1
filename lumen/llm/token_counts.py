"""Token counts of whole texts, merging only the words that are no token of their own.

A byte-level BPE tokenizer first cuts a text into words.  Every string of the
vocabulary is encoded alone beforehand; those that give one token are proven
to count one wherever they stand as a word.  Only the other words go through
the merges, each distinct one once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import chain
from unicodedata import category

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.llm.groups import read_table

#: How byte-level tokenizers cut a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words merged so far are forgotten beyond this number, longer ones at once, so that memory stays bounded.
MERGED_WORDS, MERGED_LENGTH = 1_000_000, 100
BLOCK_CHARS = 1 << 20


class TokenCounter:
    """Counts tokens as ``tokenizer`` gives them, without begin, end or other added tokens.

    Names of special tokens inside a text count as that token, which is the
    library's default.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already share out the cores
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(self.tokenizer.to_str())
        cut = parts["pre_tokenizer"] or {}
        plain = [t for t in parts["added_tokens"] if not (t["lstrip"] or t["rstrip"] or t["single_word"])]
        if (parts["normalizer"] or cut.get("type") != "ByteLevel" or cut["add_prefix_space"] or not cut["use_regex"]
                or len(plain) < len(parts["added_tokens"])):
            raise ValueError(f"{tokenizer_file} is no plain byte-level tokenizer")
        names = sorted((t["content"] for t in plain), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, names)) or r"(?!)")
        self.counts = dict.fromkeys(self.whole_tokens, 1)

    @cached_property
    def whole_tokens(self) -> list[str]:
        """Vocabulary strings that encode alone as one token."""
        names = list(self.tokenizer.get_vocab(with_added_tokens=False))
        decoded = [self.tokenizer.decoder.decode([name]) for name in names]
        return [text for text, count in zip(decoded, self.merged(decoded)) if count == 1]

    def merged(self, texts: list[str]) -> list[int]:
        return [len(found.ids) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        # the library may cut at characters of newer Unicode versions in another way
        sure = [text.isascii() or not any(category(c) == "Cn" for c in set(text)) for text in texts]
        other = iter(self.merged([text for text, ok in zip(texts, sure) if not ok]))
        parts = [self.special.split(text) if ok else [] for text, ok in zip(texts, sure)]
        words = [list(chain.from_iterable(map(WORDS.findall, own))) for own in parts]
        counts = self.counts
        if len(counts) > MERGED_WORDS:
            counts = self.counts = dict.fromkeys(self.whole_tokens, 1)
        new = [word for word in set().union(*words) if word not in counts]
        counts.update(zip(new, self.merged(new)))
        found = [sum(map(counts.__getitem__, own)) + len(around) - 1 if ok else next(other)
                 for own, around, ok in zip(words, parts, sure)]
        for word in new:
            if len(word) > MERGED_LENGTH:
                del counts[word]
        return found


@lru_cache(maxsize=1)
def counter_of(tokenizer_file: str) -> TokenCounter:
    """One counter for all tasks of a worker process."""
    return TokenCounter(tokenizer_file)


def blocks_of(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Whole texts, about a million characters at a time."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= BLOCK_CHARS:
            yield held
            held, size = [], 0
    yield held


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    A null or empty text has no bytes and no tokens.  Repeated rows stay, and
    other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(tokenizer_file)
        for batch in batches:
            texts = (text.as_py() for text in batch["text"])
            counts = [n for block in blocks_of(texts) for n in counter(block)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return documents.select("doc_id", size, "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")


def token_counts_job(spark: SparkSession, folder: str, tokenizer_file: str | None = None, limit: int = 512) -> DataFrame:
    """Token count of every document, and whether it is over the limit of a training window."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (count_tokens(read_table(spark, folder, "documents"), tokenizer_file)
            .withColumn("over_limit", F.col("n_tokens") > limit))
