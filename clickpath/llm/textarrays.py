"""Texts of an Arrow batch as flat numpy arrays: bytes, words, windows and their fingerprints.

Everything works on many texts at once and never crosses from one text into the
next. Fingerprints are 64-bit and the same in every process, so they may be
compared between tasks.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts handled at once; arrays of eight bytes for each byte stay in memory.
SLICE_BYTES = 2_000_000
# Bits of a shingle's fingerprint that are kept to compare the shingles of two texts; the rest
# number the texts of a slice, which has at most SLICE_ROWS.
CODE_BITS = 50
SLICE_ROWS = 1 << (64 - CODE_BITS)
WORD_BYTE = np.ones(256, dtype=bool)
WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False

_MIX_1, _MIX_2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x2545F4914F6CDD1D  # odd, so that its powers can be inverted modulo 2 ** 64
_SHIFT = np.uint64(33)
_BLOCK = 1 << 14


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    out = values.copy()
    spare = np.empty(min(_BLOCK, len(out)), dtype=np.uint64)
    for at in range(0, len(out), _BLOCK):  # blocks stay in the processor's cache
        part = out[at : at + _BLOCK]
        shifted = spare[: len(part)]
        for factor in (_MIX_1, _MIX_2):
            np.right_shift(part, _SHIFT, out=shifted)
            part ^= shifted
            part *= factor
        np.right_shift(part, _SHIFT, out=shifted)
        part ^= shifted
    return out


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least n of each, kept between calls."""
    if len(_powers.kept[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        rows = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            row = np.full(size, base, dtype=np.uint64)
            row[0] = 1
            rows.append(np.multiply.accumulate(row))
        _powers.kept = tuple(rows)
    return _powers.kept


_powers.kept = (np.zeros(0, np.uint64), np.zeros(0, np.uint64))


class RunningCodes:
    """Codes summed up once, so that any run of them has its fingerprint in a few operations."""

    def __init__(self, codes: np.ndarray):
        forward, self.back = _powers(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.multiply(codes, forward[: len(codes)], out=self.sums[1:])
        np.cumsum(self.sums[1:], out=self.sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A fingerprint of codes[start:end] for each pair, equal for equal contents anywhere."""
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def every(self, width: int) -> np.ndarray:
        """The same for every ``width`` consecutive codes, by start."""
        count = max(0, len(self.sums) - width)
        out = self.sums[width : width + count] - self.sums[:count]
        out *= self.back[:count]
        return mix(out)


def range_codes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return RunningCodes(codes).between(starts, ends)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the n + 1 offsets between them; a null counts as empty."""
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    kind = np.int64 if large else np.int32
    at = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def text_slices(batches: Iterator[pa.RecordBatch], text: int = 1, size: int = SLICE_BYTES):
    """Each batch cut between rows into slices of about ``size`` bytes: (rows, bytes, offsets).

    A text longer than that is a slice of its own; no text is cut.
    """
    for batch in batches:
        data, offsets = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            end = min(end, at + SLICE_ROWS, batch.num_rows)
            yield batch.slice(at, end - at), data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
            at = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = WORD_BYTE):
    """Start and end byte of every word, and the n + 1 word offsets of the texts."""
    inside = is_word[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def windows(codes: np.ndarray, width: int) -> np.ndarray:
    """A fingerprint of every ``width`` consecutive codes, by start."""
    return RunningCodes(codes).every(width)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values, by start."""
    if len(values) < width:
        return values[:0]
    have, out = 1, values
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[: len(out) - step], out[step:])
        have += step
    return out


def inside_texts(offsets: np.ndarray, width: int) -> np.ndarray:
    """For every unit, whether the window of ``width`` units that starts there ends in the same text."""
    change = np.zeros(int(offsets[-1]) + 1, dtype=np.int32)
    long = np.diff(offsets) >= width
    change[offsets[:-1][long]] += 1
    np.subtract.at(change, offsets[1:][long] - width + 1, 1)
    return np.cumsum(change[:-1]).astype(bool)


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices data[start:start + length] one after another."""
    total = int(lengths.sum())
    if not total:
        return data[:0]
    if data.dtype == np.uint8 and total > 20 * len(starts):
        raw = data.tobytes()
        return np.frombuffer(b"".join([raw[a:b] for a, b in zip(starts.tolist(), (starts + lengths).tolist(), strict=True)]), np.uint8)
    shift = starts - np.concatenate(([0], np.cumsum(lengths)[:-1]))
    return data[np.repeat(shift, lengths) + np.arange(total)]


def sequence_codes(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of the ``size`` words from each start on, which differ from those of other sizes."""
    code = np.full(len(starts), size, dtype=np.uint64)
    for i in range(size):
        code = mix(code * _STEP + words[starts + i])
    return code


def shingle_codes(words: np.ndarray, offsets: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all word shingles and the index of each one's text.

    A text with fewer words than ``width`` has its whole word sequence as its
    only shingle; a text without words has none.
    """
    counts = np.diff(offsets)
    full = np.flatnonzero(inside_texts(offsets, width)) if len(words) else np.zeros(0, np.int64)
    codes = [windows(words, width)[full]]
    owner = [np.searchsorted(offsets, full, "right") - 1]
    for size in range(1, width):
        short = np.flatnonzero(counts == size)
        if len(short):
            codes.append(sequence_codes(words, offsets[short], size))
            owner.append(short)
    return np.concatenate(codes), np.concatenate(owner)


def distinct_by_text(codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct codes, ordered by text and code; of a code, the first CODE_BITS bits are kept."""
    packed = (owner.astype(np.uint64) << np.uint64(CODE_BITS)) | (codes >> np.uint64(64 - CODE_BITS))
    packed.sort()
    packed = packed[np.append(True, packed[1:] != packed[:-1])] if len(packed) else packed
    return packed & np.uint64((1 << CODE_BITS) - 1), (packed >> np.uint64(CODE_BITS)).astype(np.int64)
