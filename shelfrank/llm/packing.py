"""Token sequences of full length, cut where texts or sentences end.

The documents of a partition are read as one stream of tokens in their order.
Dynamic programming chooses the cuts that keep padding and damage least: a cut
between documents is free, one between sentences costs a little, one inside a
sentence costs more.  For a place p, the best cut before it is the one with
the least (cost so far + place) among the last ``length`` tokens, which a
monotone queue holds ready.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import deque
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfrank.llm.storage import with_fields
from shelfrank.llm.texts import LOWER, NOT_SPACE, slices, text_buffer

#: cost of a cut between two sentences, and inside one, in tokens of padding
SENTENCE_CUT, INNER_CUT = 16, 160

#: places for cuts inside a sentence are this many tokens apart
INNER_STEP = 256

#: distinct pieces of words whose tokens a task keeps
KNOWN_PIECES = 500_000

#: text packed at once, in bytes
SLICE = 2 << 20

PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

#: runs of small letters up to this length are coded together
LETTERS = 32

#: A-Z and a-z are 1, other ASCII characters 2, and all else is 0, as are the signs that endings like 's and special tokens like <|x|> hold.
#: Words are cut between a 1 and a 2.
KIND = np.zeros(256, np.int8)
KIND[:128] = 2
KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
KIND[list(b"'<|>")] = 0


class LetterMerges:
    """A tokenizer's byte-pair merges, applied to many runs of small letters at once.

    Each round merges the first of the earliest learned pairs in every word, as
    the tokenizer does word by word, until no word holds a known pair.
    """

    def __init__(self, tokenizer: Tokenizer):
        model = json.loads(tokenizer.to_str())["model"]
        ids, merges = model["vocab"], [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        codes = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(codes, kind="stable")
        self.codes, self.ranks, self.merged = codes[order], order, np.array([ids[a + b] for a, b in merges], np.int64)
        letters = [chr(c) for c in range(0x61, 0x7B)]
        self.inner, self.final = (np.array([ids[letter + end] for letter in letters], np.int64) for end in ("", "</w>"))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """When each pair was learned; unknown ones come after all others."""
        codes = left << 32 | right
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.ranks[at], len(self.codes))

    def coded(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many of them each word has."""
        letters = np.frombuffer(b"".join(words), np.uint8) - 0x61
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        ids = self.inner[letters]
        ids[ends - 1] = self.final[letters[ends - 1]]
        none = len(self.codes)
        ranks = np.append(self.rank(ids[:-1], ids[1:]), none)[: len(ids)]
        ranks[ends - 1] = none
        while len(words):
            starts = np.cumsum(sizes) - sizes
            first = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), starts)
            going = first >> 32 < none
            if not going.any():
                break
            at = first[going] & 0xFFFFFFFF
            ids[at] = self.merged[first[going] >> 32]
            ranks[at] = ranks[at + 1]
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            ids, ranks = ids[kept], ranks[kept]
            at -= np.arange(len(at))
            sizes = sizes - going
            starts = (np.cumsum(sizes) - sizes)[going]
            follows, leads = at[at + 1 < starts + sizes[going]], at[at > starts] - 1
            for pair in (follows, leads):
                ranks[pair] = self.rank(ids[pair], ids[pair + 1])
        return ids, sizes


def in_letters(word: bytes) -> bool:
    return len(word) <= LETTERS and word.isalpha() and word.islower()


class PieceTokens:
    """Token ids by piece of a word, for tokenizers that lower the case and never join text across white space or from letters to signs and digits.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int):
        self.tokenizer, self.end_id = tokenizer, end_id
        self.merges = LetterMerges(tokenizer)
        self.clear()

    def clear(self) -> None:
        """Forget all pieces; entry 0 is the end of a document."""
        self.known: dict[bytes, int] = {}
        self.ids, self.sizes, self.closes = np.array([self.end_id], np.uint32), np.ones(1, np.int64), np.ones(1, bool)

    def entries(self, vocabulary: list[bytes]) -> np.ndarray:
        if len(self.known) + len(vocabulary) > KNOWN_PIECES:
            self.clear()
        new = sorted((w for w in vocabulary if w not in self.known), key=in_letters, reverse=True)
        self.known.update(zip(new, range(len(self.sizes), len(self.sizes) + len(new))))
        letters = sum(map(in_letters, new))
        ids, sizes = self.merges.coded(new[:letters])
        coded = [c.ids for c in self.tokenizer.encode_batch_fast([w.decode() for w in new[letters:]], add_special_tokens=False)]
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32), np.fromiter(chain.from_iterable(coded), np.uint32)])
        self.sizes = np.concatenate([self.sizes, sizes, np.fromiter(map(len, coded), np.int64, len(coded))])
        self.closes = np.append(self.closes, np.fromiter((w.endswith((b".", b"!", b"?")) for w in new), bool, len(new)))
        return np.fromiter(map(self.known.__getitem__, vocabulary), np.int64, len(vocabulary))

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of the texts, where each text ends, and where sentences end."""
        data, offsets = text_buffer(texts)
        inside = NOT_SPACE[data]
        kind = KIND[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1] | (kind[1:] + kind[:-1] == 3)
        starts = offsets[:-1][np.diff(offsets) > 0]
        first[starts] = inside[starts]
        begin = np.flatnonzero(first)
        letters = data[inside]
        if b"<|" not in letters.tobytes():  # special tokens are written in lower case
            letters = LOWER[letters]
        before = np.append(0, np.cumsum(inside))
        bounds = before[np.append(begin, len(data))].astype(np.int64)
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(bounds), pa.py_buffer(letters)]).dictionary_encode()
        entries = np.insert(self.entries(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()], np.searchsorted(begin, offsets[1:]), 0)
        starts = np.cumsum(self.sizes) - self.sizes
        own = self.sizes[entries]
        ends = np.cumsum(own)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(starts[entries] - ends + own, own)]
        return ids, ends[entries == 0], ends[self.closes[entries]]


def best_cuts(places: list[int], costs: list[int], length: int) -> list[int]:
    """The chosen places, from 0 to the last one, at most ``length`` apart.

    Two neighbouring places are never further apart than ``length``.  A sequence
    whose length is a half or a quarter of ``length`` needs no padding.
    """
    best, back = [0] * len(places), [0] * len(places)
    at = {place: i for i, place in enumerate(places)}
    shorter = [length // 2, length // 4] if length % 4 == 0 else []
    queue = deque([0])
    for i in range(1, len(places)):
        place = places[i]
        while places[queue[0]] < place - length:
            queue.popleft()
        start = queue[0]
        least = best[start] + places[start] + length - place
        for size in shorter:
            j = at.get(place - size)
            if j is not None and best[j] < least:
                start, least = j, best[j]
        best[i], back[i] = least + costs[i], start
        rank = best[i] + place
        while queue and best[queue[-1]] + places[queue[-1]] >= rank:
            queue.pop()
        queue.append(i)
    cuts = [len(places) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return [places[i] for i in reversed(cuts)]


def cut_places(total: int, text_ends: np.ndarray, sentence_ends: np.ndarray, step: int) -> tuple[list[int], list[int]]:
    """All places where a sequence may end, and what a cut there costs."""
    good, free = np.zeros(total + 1, bool), np.zeros(total + 1, bool)
    good[0] = good[total] = good[sentence_ends] = free[text_ends] = True
    places = np.flatnonzero(good)
    far = np.flatnonzero(np.diff(places) > step)
    inner = [np.arange(places[i] + step, places[i + 1], step) for i in far]
    places = np.sort(np.concatenate([places, *inner]))
    costs = np.where(free[places], 0, np.where(good[places], SENTENCE_CUT, INNER_CUT))
    return places.astype(int).tolist(), costs.tolist()


def pack(docs: DataFrame, tokenizer_file: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",), length: int = 4096,
         end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``length`` tokens.

    A document's tokens are those of its text and then ``end_id``; a null or
    empty text has only that one.  ``start`` counts the document's tokens before
    the piece and ``offset`` those before it in its sequence.  Documents keep
    their order, no token is lost or repeated, and nothing is shuffled: each
    partition fills its own sequences, so that it can be packed again alone.
    ``with_ids`` adds the piece's token ids.
    """
    content = Path(tokenizer_file).read_text(encoding="utf-8")
    rows = docs.select(*keep, F.col(text).alias("_text"))
    schema = with_fields(rows.drop("_text").schema, PIECES + ", ids array<int>" * with_ids)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        words = PieceTokens(Tokenizer.from_str(content), end_id)
        sequence = TaskContext.get().partitionId() << 40
        for batch in slices(batches, "_text", SLICE):
            ids, text_ends, sentence_ends = words.tokens(batch.column("_text"))
            cuts = np.array(best_cuts(*cut_places(len(ids), text_ends, sentence_ends, min(INNER_STEP, length)), length))
            text_starts = np.concatenate([[0], text_ends[:-1]])
            begin = np.union1d(text_starts, cuts[:-1])
            end = np.append(begin[1:], len(ids))
            row = np.searchsorted(text_starts, begin, side="right") - 1
            within = np.searchsorted(cuts, begin, side="right") - 1
            raw = memoryview(ids.astype("<u4").tobytes())
            columns = [begin - text_starts[row], end - begin, [zlib.crc32(raw[4 * a: 4 * b]) for a, b in zip(begin, end)],
                       (text_ends - text_starts)[row], sequence + within, begin - cuts[within]]
            out = [c.take(pa.array(row)) for c in batch.columns[:-1]] + [pa.array(c, pa.int64()) for c in columns]
            if with_ids:
                out.append(pa.ListArray.from_arrays(pa.array(np.append(begin, len(ids)), pa.int32()), pa.array(ids, pa.int32())))
            sequence += len(cuts) - 1
            yield pa.RecordBatch.from_arrays(out, names=schema.names)

    return rows.mapInArrow(packed, schema)
