"""Benchmark items found in training texts by a suffix automaton of the items.

The automaton holds every run of words of every item.  Reading a text's words
through it gives, at each word, the longest run of item words that ends there.
Where that run covers a whole window of an item, the text repeats the item.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.storage import with_fields
from shelfrank.llm.texts import LOWER, WORD_CHARS, covered, slices, split_words

#: consecutive item words that make a window; a shorter item is one window
WINDOW = 10

#: item text in one automaton, in bytes; more items are read as several automata, one after the other
BLOCK_BYTES = 8 << 20


class ItemAutomaton:
    """Generalised suffix automaton over word numbers, with the item windows that end in each state."""

    def __init__(self, items: dict[str, list[list[int]]], window: int = WINDOW):
        self.next: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        self.windows: dict[int, tuple[int, set[str]]] = {}
        runs = [(name, words) for name, texts in items.items() for words in texts if words]
        for _, words in runs:
            state = 0
            for word in words:
                state = self.extended(state, word)
        ends: dict[int, dict[int, set[str]]] = defaultdict(lambda: defaultdict(set))
        for name, words in runs:
            size, state = min(window, len(words)), 0
            for at, word in enumerate(words, 1):
                state = self.next[state][word]
                if at >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    ends[state][size].add(name)
        self.ends = {state: sorted(by.items()) for state, by in ends.items()}
        #: the nearest state with windows on each state's chain of suffixes
        self.near = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.near[state] = state if state in self.ends else self.near[self.link[state]]
        self.pairs = np.unique(np.array([a * 2**32 + b for _, words in runs for a, b in zip(words, words[1:])], np.int64))
        self.shortest = min([window, *(len(words) for _, words in runs)])

    def extended(self, last: int, word: int) -> int:
        """The state of the run of ``last`` with ``word`` behind it, made if it is new."""
        if word in self.next[last]:
            old = self.next[last][word]
            return old if self.length[old] == self.length[last] + 1 else self.cloned(last, word, old)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        state = len(self.next) - 1
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last != -1:
            old = self.next[last][word]
            self.link[state] = old if self.length[old] == self.length[last] + 1 else self.cloned(last, word, old)
        return state

    def cloned(self, last: int, word: int, old: int) -> int:
        """Split off the shorter runs of ``old``."""
        self.next.append(dict(self.next[old]))
        self.length.append(self.length[last] + 1)
        self.link.append(self.link[old])
        clone = self.link[old] = len(self.next) - 1
        while last != -1 and self.next[last].get(word) == old:
            self.next[last][word] = clone
            last = self.link[last]
        return clone

    def read(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """For every item window that ends in ``words``: the place after its end, its size and its items."""
        state = matched = 0
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            here = self.near[state]
            while here > 0:
                for size, names in self.ends[here]:
                    if size <= matched:
                        yield at, size, names
                here = self.near[self.link[here]]

    def hits(self, codes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Which words lie in an item window, and the items of each text.

        A window can only lie where all words and all pairs of neighbours occur
        in items, so only such runs are read through the automaton.
        """
        hit, items = np.zeros(len(codes), bool), defaultdict(set)
        known = codes >= 0
        joined = known[:-1] & known[1:]
        joined[rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < len(codes))] - 1] = False
        at = np.flatnonzero(joined)
        joined[at] = np.isin(codes[at] * 2**32 + codes[at + 1], self.pairs)
        first = known.copy()
        first[1:] &= ~joined
        begins = np.flatnonzero(first)
        last = known.copy()
        last[:-1] &= ~joined
        ends = np.flatnonzero(last) + 1
        long = ends - begins >= self.shortest
        texts = np.searchsorted(rows, begins, side="right") - 1
        for begin, end, text in zip(begins[long].tolist(), ends[long].tolist(), texts[long].tolist()):
            for stop, size, names in self.read(codes[begin:end].tolist()):
                hit[begin + stop - size: begin + stop] = True
                items[text] |= names
        return hit, items


def item_blocks(items: DataFrame, item_id: str, text: str, most: int) -> list[list[tuple[str, str]]]:
    """The items in blocks of at most ``most`` bytes of text each, or of one item.

    Only one block is held at a time while it is read, whatever the number of items.
    """
    known = items.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text")).where("text IS NOT NULL AND item IS NOT NULL")
    total = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-total // most) or 1
    part = F.pmod(F.xxhash64("item"), F.lit(count))
    return [[(r.item, r.text) for r in known.where(part == i).collect()] for i in range(count)]


def mark_items(docs: DataFrame, items: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), item_id: str = "item_id",
               item_text: str = "text", window: int = WINDOW, cleaned: bool = False, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``keep``, ``n_words``, ``n_hit`` and the sorted ``items`` of every text; with ``cleaned`` also ``clean_text``.

    Words are compared after lower-casing A-Z.  A word is hit if any occurrence
    of an item window holds it.  ``clean_text`` is the text without the hit words
    and what stands between them; a text without hits stays as it is.  A null
    text has no words, and items that are null, unnamed or without words match
    nothing.  Every input row gives one output row.
    """
    rows = docs.select(*keep, F.lit(None).cast("binary").alias("_hit"), F.array().cast("array<string>").alias("_items"), F.col(text).alias("_text"))
    schema = with_fields(docs.select(*keep).schema, "n_words long, n_hit long, items array<string>" + ", clean_text string" * cleaned)
    *before, last = [numbered(block, window) for block in item_blocks(items, item_id, item_text, block_bytes)]
    for block in before:
        rows = rows.mapInArrow(lambda batches, of=block: marked(batches, *of), rows.schema)
    return rows.mapInArrow(lambda batches: counted(batches, schema.names, cleaned, *last), schema)


def numbered(block: list[tuple[str, str]], window: int) -> tuple[pa.Array, ItemAutomaton]:
    """The distinct words of a block of items, and the automaton over their numbers."""
    words = split_words(pa.array([t for _, t in block], pa.string()), WORD_CHARS, LOWER)
    items: dict[str, list[list[int]]] = defaultdict(list)
    for (name, _), a, b in zip(block, words.rows[:-1], words.rows[1:]):
        items[name].append(words.codes[a:b].tolist())
    return words.vocabulary, ItemAutomaton(items, window)


def read_slices(batches: Iterator[pa.RecordBatch], vocabulary: pa.Array, automaton: ItemAutomaton) -> Iterator[tuple]:
    """Slices with their words, and each row's packed flags and items with those of this block added."""
    for batch in slices(batches, "_text"):
        words = split_words(batch.column("_text"), WORD_CHARS, LOWER)
        numbers = pc.fill_null(pc.index_in(words.vocabulary, vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        hit, found = automaton.hits(numbers[words.codes], words.rows)
        flags, items = batch.column("_hit").to_pylist(), batch.column("_items").to_pylist()
        for row, names in found.items():
            own = np.packbits(hit[words.rows[row]: words.rows[row + 1]])
            flags[row] = (own if flags[row] is None else own | np.frombuffer(flags[row], np.uint8)).tobytes()
            items[row] = sorted(names.union(items[row]))
        yield batch, words, flags, pa.array(items, pa.list_(pa.string()))


def marked(batches: Iterator[pa.RecordBatch], vocabulary: pa.Array, automaton: ItemAutomaton) -> Iterator[pa.RecordBatch]:
    """The same rows, with the hits of one more block of items."""
    for batch, _, flags, items in read_slices(batches, vocabulary, automaton):
        yield pa.RecordBatch.from_arrays([*batch.columns[:-3], pa.array(flags, pa.binary()), items, batch.columns[-1]], names=batch.schema.names)


def counted(batches: Iterator[pa.RecordBatch], names: list[str], cleaned: bool, vocabulary: pa.Array, automaton: ItemAutomaton) -> Iterator[pa.RecordBatch]:
    """The output rows, after the last block of items."""
    for batch, words, flags, items in read_slices(batches, vocabulary, automaton):
        texts = batch.column("_text").to_pylist() if cleaned else []
        hits = np.zeros(len(flags), np.int64)
        for row, packed in enumerate(flags):
            if packed is not None:
                a, b = words.rows[row], words.rows[row + 1]
                hit = np.unpackbits(np.frombuffer(packed, np.uint8), count=b - a).astype(bool)
                hits[row] = hit.sum()
                if cleaned:
                    texts[row] = without(words.data, words.offsets[row], words.offsets[row + 1], words.begin[a:b], words.end[a:b], hit)
        columns = [*batch.columns[:-3], pa.array(words.counts, pa.int64()), pa.array(hits), items]
        yield pa.RecordBatch.from_arrays(columns + ([pa.array(texts, pa.string())] if cleaned else []), names=names)


def without(data: np.ndarray, start: int, stop: int, begin: np.ndarray, end: np.ndarray, hit: np.ndarray) -> str:
    """The text in ``data[start:stop]`` without each run of hit words, from its first word to its last."""
    edges = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    firsts, lasts = begin[np.flatnonzero(edges == 1)], end[np.flatnonzero(edges == -1) - 1]
    keep = ~covered(firsts - start, lasts - firsts, stop - start)
    return data[start:stop][keep].tobytes().decode()
