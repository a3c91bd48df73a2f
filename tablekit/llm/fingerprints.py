"""Fingerprints of words, word runs and byte runs for whole batches of texts.

Everything here works on one piece of an Arrow batch at a time: the texts lie
end to end in one byte array, and every step is a NumPy operation over that
array. Fingerprints are 64-bit, depend on the content alone, and so agree
between tasks, executors and reruns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are taken in pieces of about this many bytes, whose arrays fit a
#: processor's cache; one longer text is a piece of its own.
PIECE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C13
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)
_BYTE_VALUES = np.random.default_rng(2718281828).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _grow(n: int) -> None:
    """Keep powers of the base and of its inverse modulo 2**64 for ``n`` places."""
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps, dtype=np.uint64)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class Runs:
    """Fingerprints of any runs of one sequence, each in constant time.

    A run's raw value is a polynomial of its elements modulo 2**64, taken as
    the difference of two prefix sums and shifted back to place 0.
    """

    def __init__(self, values: np.ndarray):
        _grow(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers[: len(values)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return scramble((self.sums[stop] - self.sums[start]) * _inverses[start])

    def raw(self, length: int) -> np.ndarray:
        """Raw values of all runs of ``length`` elements, by start. Their
        leading bits order runs at random, but are no fingerprints."""
        n = max(0, len(self.sums) - length)
        values = self.sums[length:] - self.sums[:n]
        values *= _inverses[:n]
        return values

    def every(self, length: int) -> np.ndarray:
        """Fingerprints of all runs of ``length`` elements, by start."""
        return scramble(self.raw(length))


def pieces(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into pieces of bounded size: (rows, bytes of their texts,
    place where each text begins, with the end of the last). A null text is
    an empty one."""
    texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + PIECE_BYTES, "right")) - 1)
        yield batch.slice(at, to - at), data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at]
        at = to


def separators(pattern_bytes: bytes) -> np.ndarray:
    """Table over the 256 bytes: true where the byte belongs to a word."""
    table = np.ones(256, bool)
    table[list(pattern_bytes)] = False
    return table


#: Words end at a space, tab, line feed, vertical tab, form feed or carriage return.
BLANK_SEPARATED = separators(b" \t\n\x0b\x0c\r")


class Words:
    """The words of one piece: where each starts and ends in the bytes, its
    fingerprint, and the first word of every text (with the end of the last)."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray = BLANK_SEPARATED):
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = word_bytes[data]
        begins = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
        begins[edges] = inside[1:-1][edges]
        ends[edges - 1] = inside[1:-1][edges - 1]
        self.starts = np.flatnonzero(begins)
        self.stops = np.flatnonzero(ends) + 1
        self.prints = Runs(_BYTE_VALUES[data]).of(self.starts, self.stops)
        self.firsts = np.searchsorted(self.starts, bounds)


def byte_values(data: np.ndarray) -> np.ndarray:
    """The value that stands for each byte in fingerprints of byte runs."""
    return _BYTE_VALUES[data]


def anchors(runs: Runs, firsts: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, ...]:
    """Winnow the windows of ``length`` elements down to their anchors.

    A window's anchor is the run of ``seed`` elements in it with the least
    fingerprint, the leftmost of equals, so equal windows have their anchors
    at the same place. Neighbouring windows mostly share one. Returns, for
    each stretch of windows of one text that share an anchor: text number,
    first window, last window, place of the anchor, and its fingerprint.
    """
    last_start = firsts[1:] - length  # of each text's windows
    texts = np.flatnonzero(last_start >= firsts[:-1])
    if not len(texts):
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    # Each place's rank by 32 bits of content, with the place itself below them: a text has less than 2**32 elements.
    least = runs.raw(seed)
    bits = np.uint64(32)
    least >>= bits
    least <<= bits
    least |= np.arange(len(least), dtype=np.uint64)
    span, width = 1, length - seed + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    # By window start now. Stretches begin with a text or where the anchor changes.
    new = np.zeros(len(least), bool)
    np.not_equal(least[1:], least[:-1], out=new[1:])
    new[firsts[texts]] = True
    first = np.flatnonzero(new)
    text = texts[np.searchsorted(firsts[texts], first, "right") - 1]
    inside = first <= last_start[text]
    last = np.minimum(np.append(first[1:], len(least)) - 1, last_start[text])
    text, first, last = text[inside], first[inside], last[inside]
    anchor = (least[first] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return text, first, last, anchor, runs.of(anchor, anchor + seed)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the stretches that begin at ``starts``, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit fingerprints as Spark's long type holds them."""
    return x.view(np.int64)
