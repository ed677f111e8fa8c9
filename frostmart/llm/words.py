"""Whole texts to word hashes with array arithmetic, for code inside Spark tasks.

A task receives Arrow batches of texts. Splitting them into Python strings
costs far more than the work that follows, so the helpers here find the words
of a whole batch at once on its UTF-8 bytes and give each word a 64-bit hash.
Bytes of 0x80 and above belong to non-ASCII characters only, so ASCII
separators can be looked up byte by byte.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts in one slice at most, so that a text's number, and the number after the last, fit the
#: bits above its hashes.
SLICE_ROWS = 4095
#: Bytes of text in one slice, unless a single text is longer. The arrays of a slice take about 40 times as much.
SLICE_BYTES = 500_000
#: Bits of a shingle or window hash.
CODE_BITS = 52

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20260601).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def byte_kinds(**members: Iterable[int]) -> np.ndarray:
    """Kind of every byte value: 0 for `separator`, 1, 2, ... for further groups
    in the order given, and 1 for bytes that no group names."""
    table = np.ones(256, np.uint8)
    for kind, values in enumerate(members.values()):
        table[list(values)] = kind
    return table


#: Words between ASCII white space: space, and tab to carriage return.
WHITE_SPACE = (0x20, *range(0x09, 0x0E))
SPACED = byte_kinds(separator=WHITE_SPACE)


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    """Powers 0 to n-1 of `base` modulo 2**64. Those that most slices need are kept."""
    if n <= len(_powers[base]):
        return _powers[base][:n]
    steps = np.full(max(n, SLICE_BYTES + 2), base, np.uint64)
    steps[0] = 1
    powers = np.multiply.accumulate(steps)
    if n <= SLICE_BYTES + 2:
        _powers[base] = powers
    return powers[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of a batch of texts, in reading order.

    Word i is `data[start[i]:end[i]]` with hash `code[i]`; the words of text d
    are `first[d]` to `first[d + 1] - 1`.
    """

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray

    def count(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.count())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts, and where each begins and the last ends; null is empty."""
    texts = pc.fill_null(texts, "")
    offset_type = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], offset_type)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def find_words(data: np.ndarray, text_start: np.ndarray, kinds: np.ndarray = SPACED) -> Words:
    """Maximal runs of bytes of one kind other than 0, never across two texts."""
    kind = kinds[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[text_start] = True
    start = np.flatnonzero(change[:-1] & (kind != 0))
    end = np.flatnonzero(change[1:] & (kind != 0)) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_table(_BASE, len(data)), out=total[1:])
    code = mix((total[end] - total[start]) * _power_table(_BASE_INVERSE, len(data) + 1)[start])
    return Words(data, text_start, start, end, code, np.searchsorted(start, text_start))


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of `values[bounds[d]:bounds[d + 1]]` for every text d, empty ones included."""
    total = np.zeros(len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of `size` consecutive words: hash of CODE_BITS, text, first word's index."""
    n = max(len(words.code) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(_power_table(_BASE, size + 1)[1:]):
        total += words.code[i : i + n] * factor
    owner = words.text_of_word()
    at = np.flatnonzero(owner[:n] == owner[size - 1 :]) if n else np.zeros(0, np.int64)
    return mix(total[at]) >> np.uint64(64 - CODE_BITS), owner[at], at


def keyed(code: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """One sortable number per (text, hash), texts first."""
    return (owner.astype(np.uint64) << np.uint64(CODE_BITS)) | code


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles as hashes sorted within each text, and where each text's begin.

    A text of fewer than `size` words has its whole sequence as its only
    shingle; a text without words has none.
    """
    code, owner, _ = windows(words, size)
    count = words.count()
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        place = np.arange(len(words.code)) - np.repeat(words.first[:-1], count)
        weighted = words.code * _power_table(_BASE, size + 1)[1:][np.minimum(place, size - 1)]
        whole = mix(per_text(weighted, words.first)[short] + count[short].astype(np.uint64))
        code = np.concatenate([code, whole >> np.uint64(64 - CODE_BITS)])
        owner = np.concatenate([owner, short])
    key = np.sort(keyed(code, owner))
    if len(key):
        key = key[np.concatenate([[True], key[1:] != key[:-1]])]
    first = np.searchsorted(key, np.arange(len(count) + 1, dtype=np.uint64) << np.uint64(CODE_BITS))
    return key & np.uint64((1 << CODE_BITS) - 1), first


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The indices start[i] to start[i] + length[i] - 1 of every i, joined."""
    before = np.cumsum(length) - length
    return np.arange(int(length.sum())) + np.repeat(start - before, length)


def release_memory() -> None:
    """Give freed memory back to the system.

    Spark keeps a Python process for later tasks, which would otherwise hold the most that any task
    before needed. The C library of other systems than Linux has no call for it.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def bounded_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches of at most `max_bytes` of `column`, or one row.

    Memory then depends on the longest text, not on how many rows Spark sends at once.
    """
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
            zero_copy_only=False
        )
        total = np.cumsum(size, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            room = max_bytes + (total[at - 1] if at else 0)
            upto = min(max(at + 1, int(np.searchsorted(total, room, "right"))), at + SLICE_ROWS)
            yield batch.slice(at, upto - at)
            at = upto
    release_memory()
