"""Words of whole Arrow text columns and hashes of word windows, in numpy.

Texts are read as UTF-8 bytes.  A word is a longest run of bytes that a table
of 256 flags marks as inside a word, so any pattern that names single ASCII
separators splits exactly as the regular expression would.  All functions work
on bounded slices of a column; a single text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_BYTES = np.arange(256)
#: Words end at a space and at tab, line feed, vertical tab, form feed and carriage return.
BLANK_SEPARATED = (_BYTES != 0x20) & ~((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: Words hold digits, lower-case letters and everything outside ASCII.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
)
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

#: Odd multipliers, so that each has an inverse modulo 2^64.
WINDOW_BASE, SECOND_BASE = 0xC2B2AE3D27D4EB4F, 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base^0 .. base^(count-1) modulo 2^64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        factors = np.full(max(count, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of values[start:end] for each span; equal content, equal hash."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    back = powers(pow(base, -1, 1 << 64), len(values) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word's bytes, taken eight at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, np.dtype("<u8"), padded, strides=(1,))
    keep = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    length = ends - starts
    hashes = mix(length.astype(np.uint64) ^ (eights[starts] & keep[np.minimum(length, 8)]) * np.uint64(SECOND_BASE))
    left, done = np.flatnonzero(length > 8), 8
    while len(left):
        part = eights[starts[left] + done] & keep[np.minimum(length[left] - done, 8)]
        hashes[left] = mix(hashes[left] * np.uint64(WINDOW_BASE) ^ part)
        done += 8
        left = left[length[left] > done]
    return hashes


class Words:
    """The words of a slice of texts.

    first[i]:first[i + 1] are the words of text i; start and end are their byte
    positions in data (raw before lower-casing), and hash identifies each word.
    """

    def __init__(self, texts: pa.Array, inside: np.ndarray, lower: bool = False, hashed: bool = True):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
        self.bounds = bounds - bounds[0]
        self.raw = raw
        self.data = _LOWER[raw] if lower else raw
        word = inside[self.data]
        before, after = np.zeros(len(word) + 1, bool), np.zeros(len(word) + 1, bool)
        before[1:], after[:-1] = word, word
        before[self.bounds] = False  # nothing comes before a text's first byte
        after[self.bounds] = False  # or after its last
        self.start = np.flatnonzero(word > before[:-1])
        self.end = np.flatnonzero(word > after[1:]) + 1
        self.first = np.searchsorted(self.start, self.bounds)
        self.count = np.diff(self.first)
        if hashed:
            self.hash = word_hashes(self.data, self.start, self.end)

    def text_of(self) -> np.ndarray:
        """For each word the number of its text."""
        return np.repeat(np.arange(len(self.count)), self.count)

    def windows(self, width: int, whole_short_texts: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """First and last (exclusive) word of each window of ``width`` words
        within one text; on request a shorter text is one window as a whole."""
        starts = np.arange(len(self.start))
        starts = starts[starts + width <= np.repeat(self.first[1:], self.count)]
        ends = starts + width
        if whole_short_texts:
            short = (self.count > 0) & (self.count < width)
            starts = np.concatenate([starts, self.first[:-1][short]])
            ends = np.concatenate([ends, self.first[1:][short]])
            order = np.argsort(starts, kind="stable")
            starts, ends = starts[order], ends[order]
        return starts, ends


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, cut so that a slice holds about SLICE_BYTES of
    text (one longer text is a slice of its own)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes)
        at = 0
        while at < batch.num_rows:
            used = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, used + SLICE_BYTES, "right")))
            yield batch.slice(at, to - at)
            at = to


def signed(values: np.ndarray) -> pa.Array:
    """Unsigned hashes as the signed 64-bit numbers that Spark stores."""
    return pa.array(values.view(np.int64))


def repeated(values: np.ndarray) -> np.ndarray:
    """For each value whether it occurs more than once."""
    out = np.zeros(len(values), bool)
    order = np.argsort(values)
    ranked = values[order]
    same = np.flatnonzero(ranked[1:] == ranked[:-1])
    out[order[same]] = out[order[same + 1]] = True
    return out


def sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set in each range bounds[i]:bounds[i + 1]."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[bounds])
