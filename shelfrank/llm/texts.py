"""Words of whole texts as numpy arrays.

A batch of texts is one byte buffer with the offsets of its rows.  Words are
runs of given bytes in it, so they are found for all rows at once, and each
distinct word is handled once per batch.  Byte classes are enough for words
set apart by ASCII characters, because no byte of a longer UTF-8 character is
an ASCII byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

#: texts of one slice, in bytes; a longer text is a slice of its own
SLICE_BYTES = 8 << 20

#: odd multiplier of the rolling window hash
BASE = np.uint64(0x9E3779B97F4A7C15)


def byte_class(outside: Iterable[int]) -> np.ndarray:
    """Flags of the 256 byte values: whether each belongs to a word."""
    flags = np.ones(256, bool)
    flags[list(outside)] = False
    return flags


#: words are runs of anything but ASCII white space
NOT_SPACE = byte_class([0x20, *range(0x09, 0x0E)])

#: words are runs of digits, letters and all non-ASCII characters
WORD_CHARS = byte_class([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

#: maps A-Z to a-z and leaves all other bytes
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows, and the offsets of the rows in them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most ``most`` bytes of text, or of a single row."""
    for batch in batches:
        _, offsets = text_buffer(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1)
            yield batch.slice(start, end - start)
            start = end


@dataclass
class Words:
    """The words of a slice: ``codes`` index ``vocabulary``; ``rows`` are the offsets of each text's words."""

    data: np.ndarray
    offsets: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    rows: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        known = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in self.vocabulary.to_pylist()), np.uint64,
                            len(self.vocabulary))
        return known[self.codes]

    def joined(self, kept: np.ndarray) -> list[bytes]:
        """Each text's kept words, joined by one space."""
        room = np.repeat(self.offsets[1:], self.counts)
        sizes = self.end - self.begin
        spaced = self.end < room
        data = self.data.copy()
        data[self.end[spaced]] = 0x20
        inside = np.zeros(len(data) + 1, np.int8)
        inside[self.begin] += 1
        np.subtract.at(inside, self.end + spaced, 1)
        inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
        out = data[inside][np.repeat(kept, sizes + spaced)].tobytes()
        ends = np.concatenate([[0], np.cumsum((sizes + spaced) * kept)])[self.rows]
        return [out[a:b].rstrip(b" ") for a, b in zip(ends[:-1], ends[1:])]


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, fold: np.ndarray | None = None) -> Words:
    """Find the words of every text; ``fold`` maps bytes before words are compared."""
    data, offsets = text_buffer(texts)
    inside = word_bytes[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = np.flatnonzero(np.diff(offsets))
    first[offsets[full]] = inside[offsets[full]]
    last[offsets[full + 1] - 1] = inside[offsets[full + 1] - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    letters = data[inside]
    letters = fold[letters] if fold is not None else letters
    bounds = np.concatenate([[0], np.cumsum(end - begin)]).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    encoded = words.dictionary_encode()
    return Words(data, offsets, begin, end, np.searchsorted(begin, offsets), encoded.indices.to_numpy(), encoded.dictionary)


def window_hashes(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rolling polynomial hashes of every ``size`` consecutive words of one text, and where each window starts.

    The polynomial is taken modulo 2^64 over 64-bit word hashes and mixed at
    the end, so that its upper bits can deal windows out evenly.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total *= BASE
        total += hashes[i: i + n]
    room = np.repeat(rows[1:], np.diff(rows))[:n]
    starts = np.flatnonzero(np.arange(size, size + n) <= room)
    return mixed(total[starts]), starts


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose result depends on all bits everywhere."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def covered(starts: np.ndarray, sizes: np.ndarray | int, total: int) -> np.ndarray:
    """Flags of ``total`` places: whether any span ``[start, start + size)`` holds each."""
    edge = np.bincount(starts, minlength=total + 1) - np.bincount(starts + sizes, minlength=total + 1)
    return np.cumsum(edge[:total]) > 0
