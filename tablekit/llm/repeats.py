"""Finding windows of text that occur more than once, for the two dedup operators.

Both begin alike. Every window of a text has an anchor, a short run inside it
that is chosen by content (``fingerprints.anchors``). Equal windows have equal
anchors, so windows need comparing only where anchors repeat. The stretch of
text that holds all neighbouring windows with one anchor is its *context*.
Equal contexts are repeats as a whole; only where one anchor has several
contexts is it necessary to look at single windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm import fingerprints as fp

#: Bits of the two tables that tell tasks which anchors repeat. The tables
#: have this size for any corpus. A false hit only costs a row that later joins drop.
SLOT_BITS = 26

#: A piece of text as a sequence: (fingerprint source, first element of each text and end of the last).
Sequence = Callable[[np.ndarray, np.ndarray], tuple[fp.Runs, np.ndarray]]


def word_sequence(data: np.ndarray, bounds: np.ndarray) -> tuple[fp.Runs, np.ndarray]:
    words = fp.Words(data, bounds)
    return fp.Runs(words.prints), words.firsts


def byte_sequence(data: np.ndarray, bounds: np.ndarray) -> tuple[fp.Runs, np.ndarray]:
    return fp.Runs(fp.byte_values(data)), bounds


def _slots(prints: np.ndarray) -> np.ndarray:
    return (prints >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def repeated_anchors(docs: DataFrame, sequence: Sequence, length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Two bit tables over anchor slots: anchors that occur again, and those
    of them that occur in different contexts."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in fp.pieces(batch, "text"):
                runs, firsts = sequence(data, bounds)
                _, lo, hi, _, anchor = fp.anchors(runs, firsts, length, seed)
                yield pa.RecordBatch.from_arrays([fp.signed(anchor), fp.signed(runs.of(lo, hi + length))], ["anchor", "context"])

    slot = F.shiftrightunsigned("anchor", 64 - SLOT_BITS) + 1
    rows = (
        docs.select("text").mapInArrow(emit, "anchor long, context long")
        .groupBy("anchor").agg(F.count("*").alias("n"), F.min("context").alias("least"), F.max("context").alias("most"))
        .where("n > 1")
        .groupBy(F.bitmap_bucket_number(slot).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("again"),
             F.bitmap_construct_agg(F.when(F.col("least") != F.col("most"), F.bitmap_bit_position(slot))).alias("varied"))
        .collect()  # at most 2 ** SLOT_BITS bits each
    )
    tables = np.zeros((2, 1 << (SLOT_BITS - 3)), np.uint8)
    for row in rows:
        at = (row.part - 1) * 4096
        for table, bits in zip(tables, (row.again, row.varied)):
            table[at : at + 4096] = np.frombuffer(bits, np.uint8)
    return tables[0], tables[1]


def _has(table: np.ndarray, prints: np.ndarray) -> np.ndarray:
    slots = _slots(prints)
    return (table[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


class _Sent:
    """Remembers, in fixed space, contexts whose content this task has sent."""

    def __init__(self, bits: int = 18):
        self.table, self.mask = np.zeros(1 << bits, np.uint64), np.uint64((1 << bits) - 1)

    def first_time(self, contexts: np.ndarray) -> np.ndarray:
        slots = (contexts & self.mask).astype(np.int64)
        new = self.table[slots] != contexts
        _, once = np.unique(contexts, return_index=True)
        first = np.zeros(len(contexts), bool)
        first[once] = True
        self.table[slots] = contexts
        return new & first


def repeated_places(
    docs: DataFrame, sequence: Sequence, length: int, seed: int,
    content: Callable[[np.ndarray, fp.Runs, np.ndarray, np.ndarray], pa.Array], content_type: str,
) -> DataFrame:
    """Every place whose anchor occurs again: ``context``, document ``k, t``,
    ``first`` window, number ``n`` of windows, ``lead`` from the first window to
    the anchor, and ``content``: what is needed
    to compare single windows, given at least once for every context whose
    anchor has others."""
    tables = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs, sequence, length, seed))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurs, varies = tables.value
        sent = _Sent()
        for batch in batches:
            for rows, data, bounds in fp.pieces(batch, "text"):
                runs, firsts = sequence(data, bounds)
                found = fp.anchors(runs, firsts, length, seed)
                text, lo, hi, at, anchor = (x[_has(occurs, found[-1])] for x in found)
                context = runs.of(lo, hi + length)
                send = _has(varies, anchor)
                send[send] = sent.first_time(context[send])
                yield pa.RecordBatch.from_arrays(
                    [fp.signed(context), rows.column("k").take(text), rows.column("t").take(text),
                     (lo - firsts[text]).astype(np.int32), (hi - lo + 1).astype(np.int32),
                     (at - lo).astype(np.int32), content(data, runs, lo, np.where(send, hi - lo + 1, 0))],
                    ["context", "k", "t", "first", "n", "lead", "content"])

    return docs.select("k", "t", "text").mapInArrow(emit, f"context long, k long, t long, first int, n int, lead int, content {content_type}")


def cut_out(docs: DataFrame, ranges: DataFrame, unit: Callable, result: str) -> DataFrame:
    """Apply to every document the ``unit`` function that removes what its
    ``ranges`` (``k, t, start, stop``) cover. ``docs`` is ``keyed``;
    ranges of one document are gathered, as many as it has anchors at most."""
    per_text = ranges.groupBy("k", "t").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    joined = docs.join(per_text, ["k", "t"], "left").select("doc_id", "text", "ranges")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in fp.pieces(batch, "text"):
                yield unit(rows.column("doc_id"), data, bounds, *_flat(rows.column("ranges")))

    return joined.mapInArrow(emit, result)


def _flat(ranges: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and stop of every range."""
    sizes = ranges.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = ranges.flatten()
    text = np.repeat(np.arange(len(ranges)), sizes)
    return text, flat.field("start").to_numpy(zero_copy_only=False), flat.field("stop").to_numpy(zero_copy_only=False)


def covered(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in at least one range."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(stops, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def byte_rows(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """One binary value for each pair of neighbouring ``offsets`` into ``data``."""
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
