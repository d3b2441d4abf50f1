"""Chat transcripts as training windows of a limited number of tokens.

Running sums of the turns' tokens cut a conversation between turns.  Each
window opens with the system turn, repeats a limited part of the turns before
it as context, and then holds new turns.  Only new assistant turns are targets
of the loss, so each is learnt once.

Turns are shuffled and sorted once; the windows are then written in one pass
over the turns of each task.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What tokenizers and templates may take for a mark of their own when it occurs inside a text.
_CONTROL = r"(\||/?s>|/?INST\]|</?SYS>)"
NEW, AGAIN, END = "<|turn new ", "<|turn again ", "<|end|>"
#: Windows are passed on in batches of about this many bytes.
BATCH_BYTES = 16_000_000


def escaped(text: Column) -> Column:
    """Add a backslash after the bracket that opens a control string; one that is there already gets one more."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2$3")


def word_count(text: Column) -> Column:
    """A token count for budgets: words and single punctuation marks."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]")).cast("long")


def filled(turns: Iterator[tuple], budget: int, history: int) -> Iterator[tuple]:
    """Windows (conv_id, window, text, n_tokens) of turns (conv_id, first, system, tokens, body) in order.

    A window takes new turns as long as they fit beside system turn and
    history.  ``first`` marks the first turn of a conversation.
    """
    begun = False
    for conv_id, first, system, tokens, body in turns:
        if first:
            if begun:
                yield of, window, b"".join(parts), total
            begun, of, opening, head = True, conv_id, [(tokens, body)] if system else [], tokens if system else 0
            window = total = before = start = 0
            parts, new = [], []
        elif before > start and before + tokens - start > budget - head - min(start, history):
            yield of, window, b"".join(parts), total
            again = opening + [(n, text) for at, n, text in new if before - at <= history]
            parts, total = [AGAIN.encode() + text for _, text in again], sum(n for n, _ in again)
            window, start, new = window + 1, before, []
        parts.append(NEW.encode() + body)
        total += tokens
        if not system:
            new.append((before, tokens, body))
            before += tokens
    if begun:
        yield of, window, b"".join(parts), total


def _write_windows(budget: int, history: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            schema = pa.schema([first.schema.field("conv_id"), ("window", pa.int64()), ("text", pa.binary()), ("n_tokens", pa.int64())])
            turns = (turn for batch in chain([first], batches) for turn in zip(*(c.to_pylist() for c in batch.columns)))
            found, size = [], 0
            for window in chain(filled(turns, budget, history), [None]):
                if window:
                    found.append(window)
                    size += len(window[2])
                if found and (size >= BATCH_BYTES or not window):
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
                    found, size = [], 0
    return write


def chat_windows(turns: DataFrame, budget: int = 1024, history: int = 128, tokens=word_count) -> DataFrame:
    """Windows (conv_id, window, text, n_tokens) of conversations (conv_id, turn, role, text).

    Turns are taken in the order of turn, role and text; a null text or role
    counts as empty, null ids form one conversation, repeated rows are turns of
    their own.  A conversation within the budget is one window; a window
    exceeds the budget only if it holds a single new turn that is longer than
    the room beside system turn and history.  In ``text`` each turn stands as
    ``<|turn new role|>...<|end|>``, or ``again`` in place of ``new`` if it is
    context; control strings inside texts and roles are escaped.
    """
    order = ("turn", "role", "text")
    body = F.concat(F.regexp_replace(escaped(F.col("role")), r"\|", "/"), F.lit("|>"), escaped(F.col("text")), F.lit(END))
    placed = (turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
              .withColumn("first", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)) == 1)
              .sortWithinPartitions("conv_id", *order)
              .select("conv_id", "first", (F.col("first") & (F.col("role") == "system")).alias("system"),
                      (tokens(F.col("text")) + 2).alias("tokens"), body.cast("binary").alias("body")))
    written = T.StructType([placed.schema["conv_id"], T.StructField("window", T.LongType()),
                            T.StructField("text", T.BinaryType()), T.StructField("n_tokens", T.LongType())])
    return (placed.mapInArrow(_write_windows(budget, history), written)
            .withColumn("text", F.col("text").cast("string")))


def read_windows(windows: DataFrame) -> DataFrame:
    """New turns of each window as read from its text: arrays ``roles``, ``texts`` and ``is_target``.

    ``is_target`` marks the texts that the loss covers.
    """
    new = F.filter(F.split("text", re.escape(END)), lambda x: x.startswith(NEW))
    turns = F.transform(new, lambda x: F.struct(
        unescaped(F.substr(F.substring_index(x, "|>", 1), F.lit(len(NEW) + 1))).alias("role"),
        unescaped(F.substr(x, F.position(F.lit("|>"), x) + 2)).alias("text")))
    return (windows.select("conv_id", "window", "n_tokens", F.length("text").alias("chars"), turns.alias("turns"))
            .select("conv_id", "window", "n_tokens", "chars", F.col("turns.role").alias("roles"),
                    F.col("turns.text").alias("texts"),
                    F.transform("turns", lambda x: x["role"] == "assistant").alias("is_target")))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, what its formatted windows hold: turns, and the text that the loss covers."""
    turns = F.arrays_zip("roles", "texts", "is_target").alias("turns")
    whole = read_windows(windows).groupBy("conv_id").agg(
        F.sum("chars").cast("long").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("window", turns))).alias("parts"))
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["roles"], F.lit("\n"), x["texts"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform(F.filter("turns", lambda x: x["is_target"]), lambda x: x["texts"]), "")
    return (whole.select("conv_id", "formatted_chars", F.flatten("parts.turns").alias("turns"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    learnt.alias("loss"), "formatted_chars")
            .select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))
