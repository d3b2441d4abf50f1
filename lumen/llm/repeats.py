"""Removal of repeated passages: every byte inside a 100-byte string that also starts earlier.

Sorting all suffixes of a corpus is out of reach, and needless.  In each
100-byte string one place, chosen by content alone, is its anchor; strings
that are equal have equal anchors.  Neighbouring strings with the same anchor
travel as one row of numbers.  Most rows are settled by these numbers.  The
rest lie at the edges of repeated passages: only their strings are sorted as
suffixes, by their first words as far as these differ (shallow), and then, in
groups with long common prefixes, by blind tries (deep).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.llm.groups import read_table, stored, whole_groups
from lumen.llm.words import BLOCK, blocks, codes, mixed, powers

LENGTH = 100
#: Bytes that are hashed at a place; of all places in a string, the anchor has the smallest hash.
ANCHOR = 24
#: Contexts of one anchor that are sorted in one task.
CROWD = 20_000
_BASE = 0x9E3779B97F4A7C15


def _codes() -> np.ndarray:
    table = codes(fold_case=False)
    white = np.flatnonzero(table == 0)
    table[white] = mixed(white.astype(np.uint64) + np.uint64(99)) | np.uint64(1)
    return table


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours, from each place on."""
    reach, out = 1, values
    while 2 * reach <= width:
        out, reach = np.minimum(out[:-reach], out[reach:]), 2 * reach
    return np.minimum(out[:len(out) - (width - reach)], out[width - reach:]) if width > reach else out


class Anchors:
    """Finds the anchors of one block of texts after another."""

    def __init__(self, length: int = LENGTH) -> None:
        self.length, self.table = length, _codes()
        self.up = self.down = np.zeros(0, np.uint64)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> pd.DataFrame:
        """Runs of strings with one anchor: ``text`` (number), ``start``, ``n``, hashes ``anchor`` and ``context``.

        ``context`` covers all bytes of the run's strings and the anchor's place among them.
        """
        length = self.length
        if len(data) < length:
            return pd.DataFrame({"text": [], "start": [], "n": [], "anchor": [], "context": []})
        if len(self.up) <= len(data):
            size = max(len(data) + 1, BLOCK + (BLOCK >> 2))
            self.up, self.down = powers(size), powers(size, pow(_BASE, -1, 2**64))
        before = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.table[data] * self.up[:len(data)], out=before[1:])
        places = mixed((before[ANCHOR:] - before[:-ANCHOR]) * self.down[:len(data) - ANCHOR + 1])
        bits = np.uint64(max(28, len(data).bit_length()))
        ranked = (places >> bits << bits) | np.arange(len(places), dtype=np.uint64)
        owner = _least(ranked, length - ANCHOR + 1) & np.uint64((1 << int(bits)) - 1)
        inside = np.zeros(len(owner) + 1, np.int8)  # strings must end before their text's newline
        sizes = np.diff(offsets) - 1
        long = sizes >= length
        np.add.at(inside, offsets[:-1][long], 1)
        np.add.at(inside, offsets[:-1][long] + sizes[long] - length + 1, -1)
        inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
        starts = np.flatnonzero(new)
        n = np.diff(np.append(starts, len(owner)))
        starts, n = starts[inside[starts]], n[inside[starts]]
        anchor = owner[starts].astype(np.int64)
        content = (before[starts + n - 1 + length] - before[starts]) * self.down[starts]
        shape = ((anchor - starts) << 32 | n).astype(np.uint64)
        text = np.searchsorted(offsets, starts, "right") - 1
        return pd.DataFrame({"text": text, "start": starts - offsets[text], "n": n, "anchor": places[anchor].view(np.int64),
                             "context": mixed(content ^ mixed(shape)).view(np.int64)})


def find_anchors(documents: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        anchors = Anchors(length)
        for batch in batches:
            ids, at, parts = batch["doc_id"].to_numpy(), 0, []
            for data, offsets in blocks(batch["text"].to_pylist()):
                found = anchors(data, offsets)
                found.insert(0, "doc_id", ids[at + found.pop("text").to_numpy(np.int64)])
                at += len(offsets) - 1
                parts.append(found)
            if parts:
                yield pa.RecordBatch.from_pandas(_settled_here(pd.concat(parts)), schema, preserve_index=False)

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("n", pa.int32()), ("anchor", pa.int64()),
                        ("context", pa.int64()), ("settled", pa.bool_())])
    return documents.mapInArrow(find, "doc_id long, start int, n int, anchor long, context long, settled boolean")


def _settled_here(found: pd.DataFrame) -> pd.DataFrame:
    """Mark runs that the same batch holds earlier; a number of their own keeps them from meeting in one task."""
    found = found.sort_values(["anchor", "context", "doc_id", "start"])
    settled = found.duplicated(["anchor", "context"]).to_numpy()
    own = mixed(mixed(found["doc_id"].to_numpy(np.int64).view(np.uint64)) + found["start"].to_numpy(np.int64).view(np.uint64))
    return found.assign(anchor=np.where(settled, own.view(np.int64), found["anchor"]), settled=settled)


def equal_strings(data: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings of ``length`` bytes at ``starts``: their order, and the number of each one's value in it.

    Shallow: two words of eight bytes, the second only where the first ones
    are equal.  Deep: see ``_blind_trie``.
    """
    words = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        words = (words[:-width] << np.uint64(8 * width)) | words[width:]
    order = np.argsort(words[starts], kind="stable")
    group = np.cumsum(np.diff(words[starts[order]], prepend=words[starts[order][:1]]) != 0)
    for refine in (lambda rows: words[starts[rows] + 8][None], lambda rows: None):
        sizes = np.bincount(group)
        tied = np.flatnonzero(sizes[group] > 1)
        rows = order[tied]
        if not len(rows):
            break
        keys = refine(rows)
        if keys is None:
            place, inner = _blind_trie(data, starts[rows], group[tied], length)
        else:
            place = np.lexsort([keys[0], group[tied]])
            inner = keys[0][place]
        order[tied] = rows[place]
        fine = np.zeros(len(order), inner.dtype)
        fine[tied] = inner
        new = np.ones(len(order), bool)
        new[1:] = (group[1:] != group[:-1]) | (fine[1:] != fine[:-1])
        group = np.cumsum(new) - 1
    return order, group


def _blind_trie(data: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of strings inside their groups, and a number for each value.

    A node of a blind trie keeps only the depth at which its strings first
    differ and branches on the byte there; what they share is never looked at
    again.  All groups grow their next nodes together.
    """
    order, group = np.arange(len(starts)), group.copy()
    strings = np.lib.stride_tricks.sliding_window_view(data, length)
    open_ = np.ones(len(starts), bool)
    while open_.any():
        rows = np.flatnonzero(open_)
        firsts = np.flatnonzero(np.diff(group[rows], prepend=group[rows[:1]] - 1))
        sizes = np.diff(np.append(firsts, len(rows)))
        own = strings[starts[order[rows]]]
        differs = np.logical_or.reduceat(own != np.repeat(own[firsts], sizes, axis=0), firsts, axis=0)
        depth = np.where(differs.any(1), differs.argmax(1), -1)
        split = np.repeat(depth >= 0, sizes)
        branch = own[np.arange(len(rows)), np.repeat(np.maximum(depth, 0), sizes)]
        place = np.lexsort([branch, group[rows]])
        order[rows] = order[rows[place]]
        value = np.zeros(len(order), np.int64)
        value[rows[split]] = branch[place][split].astype(np.int64) + 1
        new = np.ones(len(order), bool)
        new[1:] = (group[1:] != group[:-1]) | (value[1:] != value[:-1])
        group = np.cumsum(new) - 1
        open_[rows] = split
        open_ &= np.bincount(group)[group] > 1
    return order, group


def sort_contexts(contexts: DataFrame, length: int) -> DataFrame:
    """Settle the strings inside contexts (part, doc_id, start, bytes, alone) that meet in a part.

    Returns ``repeated`` runs of strings (doc_id, start, n).  Where the part is
    not ``alone`` in having its anchor, the first place of each string comes
    back too, with its bytes, to meet those of the other parts.
    """
    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "part"):
            rows = rows.sort_values(["doc_id", "start"], kind="stable")
            for few in _by_part(rows):
                sizes = few["bytes"].map(len).to_numpy()
                n, ends = sizes - length + 1, np.cumsum(sizes)
                data = np.frombuffer(b"".join(few["bytes"]), np.uint8)
                context = np.repeat(np.arange(len(few)), n)
                inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                at = (ends - sizes)[context] + inner
                order, value = equal_strings(data, at, length)
                # equal strings keep the order of documents and places; overlapping contexts repeat a place
                doc, place = few["doc_id"].to_numpy()[context], few["start"].to_numpy()[context] + inner
                rank = np.lexsort([place[order], doc[order], value])
                order, value = order[rank], value[rank]
                first = np.diff(value, prepend=-1) != 0
                head = np.flatnonzero(first)[np.cumsum(first) - 1]
                again = (doc[order] != doc[order[head]]) | (place[order] != place[order[head]])
                repeated = np.zeros(len(at), bool)
                repeated[order[again]] = True
                runs = np.flatnonzero(repeated & ~((np.diff(context, prepend=-1) == 0) & np.append(False, repeated[:-1])))
                ends_ = np.flatnonzero(repeated & ~((np.diff(context, append=-1) == 0) & np.append(repeated[1:], False)))
                yield pd.DataFrame({"doc_id": doc[runs], "start": place[runs], "n": ends_ - runs + 1, "repeated": True,
                                    "bytes": None})
                open_ = np.flatnonzero(~repeated & ~few["alone"].to_numpy(bool)[context])
                yield pd.DataFrame({"doc_id": doc[open_], "start": place[open_], "n": 1, "repeated": False,
                                    "bytes": [data[i:i + length].tobytes() for i in at[open_]]})

    return contexts.repartition("part").sortWithinPartitions("part").mapInPandas(
        settle, "doc_id long, start int, n int, repeated boolean, bytes binary")


def _by_part(rows: pd.DataFrame, most: int = 4_000) -> Iterator[pd.DataFrame]:
    """A few thousand contexts at a time, never cutting a part."""
    rows = rows.sort_values("part", kind="stable")
    ends = np.flatnonzero(np.diff(rows["part"].to_numpy(np.int64), append=rows["part"].iat[-1] + 1)) + 1
    begin = 0
    while begin < len(rows):
        end = ends[min(np.searchsorted(ends, begin + most), len(ends) - 1)]
        yield rows.iloc[begin:end]
        begin = end


def repeated_strings(documents: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Runs (doc_id, start, n) of strings that also start earlier: smaller doc_id, or same text and earlier start."""
    anchors = find_anchors(documents, length).repartition("anchor")
    same, of = Window.partitionBy("anchor", "context").orderBy("doc_id", "start"), Window.partitionBy("anchor")
    met = stored(
        anchors.withColumn("earlier", F.col("settled") | (F.row_number().over(same) > 1))
        .withColumn("open", F.min("context").over(of) < F.max("context").over(of))
        .withColumn("crowd", F.count(F.when(~F.col("earlier"), 1)).over(of))
        .where("earlier or open").drop("context", "settled"), "anchors")
    blocks_ = F.ceil(F.col("crowd") / crowd)
    wanted = met.where("not earlier").select(
        "doc_id", F.struct("start", "n", F.xxhash64("anchor", F.pmod(F.xxhash64("doc_id"), blocks_)).alias("part"),
                           (blocks_ == 1).alias("alone")).alias("place"))
    wanted = wanted.groupBy("doc_id").agg(F.collect_list("place").alias("places"))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, places in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["places"].to_pylist()):
                data = text.encode()
                rows += [(p["part"], doc, p["start"], data[p["start"]:p["start"] + p["n"] - 1 + length], p["alone"])
                         for p in places]
            columns = zip(*[r for r in rows if len(r[3]) >= length])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)] or
                                             [pa.array([], f.type) for f in schema], schema=schema)

    schema = pa.schema([("part", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("bytes", pa.binary()),
                        ("alone", pa.bool_())])
    contexts = documents.join(wanted, "doc_id").select("doc_id", "text", "places").mapInArrow(
        cut_out, "part long, doc_id long, start int, bytes binary, alone boolean")
    settled = stored(sort_contexts(contexts, length), "contexts")
    # an anchor with several parts: what is new in each meets by content, at most once from each part
    others = settled.where("not repeated").select(F.xxhash64("bytes").alias("part"), "doc_id", "start", "bytes",
                                                  F.lit(True).alias("alone"))
    runs = ["doc_id", "start", "n"]
    return (met.where("earlier").select(runs).unionByName(settled.where("repeated").select(runs))
            .unionByName(sort_contexts(others, length).select(runs)))


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, ``kept`` (the remaining bytes) and ``spans`` (start and end of each removed run).

    Texts are taken as UTF-8 bytes, null as empty; a match never crosses
    documents.  Rows without an id stay whole and count for no other row; ids
    are expected to be unique.  Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    runs = repeated_strings(texts.where(F.col("doc_id").isNotNull()), length).groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("n").alias("counts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, starts, counts in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "starts", "counts"))):
                data, spans = text.encode(), []
                for start, n in sorted(zip(starts or (), counts or ())):
                    end = min(start + n - 1 + length, len(data))
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], end)
                    else:
                        spans.append([start, end])
                bounds = [0, *(x for span in spans for x in span), len(data)]
                out.append({"doc_id": doc, "n_bytes": len(data), "spans": spans,
                            "kept": b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))})
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()),
                        ("spans", pa.list_(pa.list_(pa.int64())))])
    return texts.join(runs, "doc_id", "left").select("doc_id", "text", "starts", "counts").mapInArrow(
        cut, "doc_id long, n_bytes long, kept binary, spans array<array<long>>")


def removed_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from, and what is left of, every document."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
