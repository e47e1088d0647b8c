"""Text without the byte strings that stand anywhere else, found with suffix arrays.

Only suffixes that begin alike can share a long prefix, so they are first dealt
out by what they contain.  Every string of the given length has an anchor: its
gram with the smallest hash.  Equal strings have equal anchors at the same
distance, so a string whose anchor is unique is unique itself, and all others
can be sorted anchor by anchor, in as many tasks as the data needs.  Each task
sorts its suffixes by the difference-cover algorithm: it sorts the triples at
two of every three places, recurses on their names until they tell apart as
much as is asked, and merges the remaining suffixes in.  Neighbours in that
order whose prefixes agree are repeats.

A passage that very many texts hold gives one anchor as many different
surroundings.  These are too many to sort at once, but equal strings have their
anchor at one distance, so they are compared one distance after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from shelfrank.llm.repeats import Places, answered, anywhere, identified, part_count, places_of, repeated_places, with_places
from shelfrank.llm.storage import stored
from shelfrank.llm.texts import BASE, covered, mixed, text_buffer

#: bytes of a string that counts as repeated, and of an anchor
LENGTH, GRAM = 200, 32

#: bits of a place beside the hash by which anchors are chosen
PLACE_BITS = 30

#: bytes of text whose anchors are computed at once, and whose suffixes are sorted at once
BLOCK_BYTES, SORTED_BYTES = 2 << 20, 512 << 10


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on, built by doubling."""
    out, size, factor = mixed(data.astype(np.uint64) + np.uint64(1)), 1, int(BASE)
    while size < GRAM:
        out = out[:-size] * np.uint64(factor) + out[size:]
        size, factor = 2 * size, factor * factor % 2**64
    return mixed(out)


def owners(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The strings of ``length`` bytes inside one text: where each starts, its anchor's place, and keys of all grams."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = gram_hashes(data)
    least = (hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(hashes), dtype=np.uint64)
    span, reach = length - GRAM + 1, 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < span:
        least = np.minimum(least[: len(least) - (span - reach)], least[span - reach:])
    room = np.repeat(offsets[1:], np.diff(offsets))[: len(least)]
    starts = np.flatnonzero(np.arange(length, length + len(least)) <= room)
    # anchors have small hashes, which would all be dealt to the first group
    return starts, (least[starts] & np.uint64(2**PLACE_BITS - 1)).astype(np.int64), mixed(hashes)


def blocks_of(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts in blocks: the first row, the bytes and their offsets."""
    data, offsets = text_buffer(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, side="right")) - 1)
        yield start, data[offsets[start]: offsets[end]], offsets[start: end + 1] - offsets[start]
        start = end


def dense(values: np.ndarray) -> np.ndarray:
    """Ranks from 1, equal for equal values."""
    return np.unique(values, return_inverse=True)[1] + 1


def suffix_ranks(symbols: np.ndarray, need: int) -> np.ndarray:
    """Ranks of all suffixes by at least their first ``need`` symbols (each 1 or more), by difference cover modulo 3."""
    size = len(symbols)
    if size % 3 == 1:
        # the last triple at 1 modulo 3 has to reach past the end, else it runs on into the first at 2
        return suffix_ranks(np.append(symbols + 1, 1), need)[:size]
    padded = np.concatenate([symbols, np.zeros(4, np.int64)])
    pairs = padded[:-1] * (int(symbols.max(initial=0)) + 1) + padded[1:]
    pairs = np.append(dense(pairs) * (pairs > 0), 0)
    places = [np.arange(i, size, 3) for i in range(3)]
    sample = np.concatenate(places[1:])
    if not len(sample):
        return np.ones(size, np.int64)
    names = dense(pairs[sample] * (size + 1) + padded[sample + 2])
    if need > 3 and names.max() < len(names):
        names = suffix_ranks(names, -(-need // 3))
    ranks = np.zeros(size + 4, np.int64)
    ranks[sample] = dense(names)
    whole = size + 2
    # the keys by which suffixes at 0 compare with those at 1 and at 2, modulo 3
    by_next = padded[:size] * whole + ranks[1: size + 1]
    by_second = pairs[:size] * whole + ranks[2: size + 2]
    less = np.zeros(size, np.int64)
    sampled = np.sort(ranks[sample])
    less[sample] = np.searchsorted(sampled, ranks[sample])
    zero = places[0]
    less[zero] = np.searchsorted(np.sort(by_next[zero]), by_next[zero])
    for other, keys in ((places[1], by_next), (places[2], by_second)):
        ordered, ordered_zero = np.sort(keys[other]), np.sort(keys[zero])
        less[zero] += np.searchsorted(ordered, keys[zero])
        less[other] += np.searchsorted(ordered_zero, keys[other])
    return less + 1


def repeated_starts(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``starts`` begin a string of ``length`` bytes that begins at another of them too."""
    order = starts[np.argsort(suffix_ranks(data.astype(np.int64) + 1, length)[starts], kind="stable")]
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    alike = np.arange(len(order) - 1)
    for at in [*range(0, length - 7, 8), length - 8]:
        first, second = (np.ascontiguousarray(words[order[alike + i] + at]).view(np.uint64).ravel() for i in (0, 1))
        alike = alike[first == second]
    found = np.zeros(len(data), bool)
    found[order[alike]] = found[order[alike + 1]] = True
    return found[starts]


def repeated_by_distance(data: np.ndarray, begins: np.ndarray, sizes: np.ndarray, anchors: np.ndarray, length: int) -> np.ndarray:
    """The places in ``data`` where a string starts that another unit holds too, for units with one anchor, which lies at ``anchors`` in each."""
    strings = np.lib.stride_tricks.sliding_window_view(data, length)
    found = [np.zeros(0, np.int64)]
    for distance in range(int(anchors.max()) + 1):
        starts = (begins + anchors - distance)[(anchors >= distance) & (anchors - distance + length <= sizes)]
        if len(starts) > 1:
            codes = pa.Array.from_buffers(pa.binary(length), len(starts), [None, pa.py_buffer(strings[starts])]).dictionary_encode().indices.to_numpy()
            found.append(starts[np.bincount(codes)[codes] > 1])
    return np.concatenate(found)


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of set flags."""
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


def sorted_together(units: np.ndarray, group: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """``units``, which are in order of their group, in pieces of whole groups of about ``SORTED_BYTES``."""
    new = np.flatnonzero(np.diff(group, prepend=-1))
    before = np.append(0, np.cumsum(sizes))[np.append(new, len(units))]
    while len(new):
        end = max(1, int(np.searchsorted(before, before[0] + SORTED_BYTES, side="right")) - 1)
        yield units[new[0]: new[end] if end < len(new) else len(units)]
        new, before = new[end:], before[end:]


def distinct_units(blocks: Iterator[tuple[bytes, np.ndarray]]) -> tuple[np.ndarray, pa.Array]:
    """Units given as blocks of their bytes and sizes: the number of each, and the distinct units by number."""
    numbers: dict[bytes, int] = {}
    codes = [np.zeros(0, np.int64)]
    for content, sizes in blocks:
        bounds = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        coded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(content)]).dictionary_encode()
        own = np.array([numbers.setdefault(unit, len(numbers)) for unit in coded.dictionary.to_pylist()], np.int64)
        codes.append(own[coded.indices.to_numpy()])
    return np.concatenate(codes), pa.array(list(numbers), pa.large_binary())


def repeated_runs(codes: np.ndarray, distinct: pa.Array, keys: np.ndarray, anchors: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of repeated strings inside units: the unit of each run, and its first and last start there.

    A unit holds neighbouring strings with one anchor, whose hash is its key and
    whose place in the unit is given too.  ``codes`` number the units' bytes in ``distinct``.
    """
    sizes = np.diff(np.frombuffer(distinct.buffers()[1], np.int64)[: len(distinct) + 1])
    counts = np.bincount(codes, minlength=len(distinct))
    key, anchor = np.zeros(len(distinct), np.uint64), np.zeros(len(distinct), np.int64)
    key[codes], anchor[codes] = keys, anchors
    _, group, variants = np.unique(key, return_inverse=True, return_counts=True)
    first, last, of = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    many = np.flatnonzero(counts > 1)
    first.append(np.zeros(len(many), np.int64)), last.append(sizes[many] - length), of.append(many)
    unsure = np.flatnonzero(variants[group] > 1)
    unsure = unsure[np.argsort(group[unsure], kind="stable")]
    for some in sorted_together(unsure, group[unsure], sizes[unsure]):
        chosen = distinct.take(pa.array(some))
        offsets = np.frombuffer(chosen.buffers()[1], np.int64)[: len(chosen) + 1]
        data = np.frombuffer(chosen.buffers()[2], np.uint8)[: offsets[-1]]
        found = np.zeros(len(data) + 1, bool)
        if len(data) > 2 * SORTED_BYTES and group[some[0]] == group[some[-1]]:
            found[repeated_by_distance(data, offsets[:-1], sizes[some], anchor[some], length)] = True
        else:
            spans = np.diff(offsets) - length + 1
            starts = np.arange(spans.sum()) + np.repeat(offsets[:-1] - np.cumsum(spans) + spans, spans)
            found[starts] = repeated_starts(data, starts, length)
        a, b = runs(found)
        unit = np.searchsorted(offsets, a, side="right") - 1
        once = counts[some[unit]] == 1
        first.append((a - offsets[unit])[once]), last.append((b - offsets[unit])[once]), of.append(some[unit[once]])
    first, last, of = (np.concatenate(x) for x in (first, last, of))
    # every unit gets the runs of its distinct form
    order = np.argsort(of, kind="stable")
    bounds = np.searchsorted(of[order], np.arange(len(distinct) + 1))
    own = np.diff(bounds)[codes]
    unit = np.repeat(np.arange(len(codes)), own)
    run = order[np.arange(own.sum()) + np.repeat(bounds[codes] - np.cumsum(own) + own, own)]
    return unit, first[run], last[run]


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the other bytes, in order) for every row.

    Texts are taken as UTF-8 bytes.  Each byte goes that is covered by a string
    of ``length`` bytes which also starts anywhere else, in the same text or
    another; strings may overlap and don't cross texts, and they are judged on
    the input.  ``n_spans`` counts the longest removed stretches.  A null text
    is empty.
    """
    def keys_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, rows, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for first, data, offsets in blocks_of(texts):
            _, owner, hashes = owners(data, offsets, length)
            anchors = np.unique(owner)
            row = np.searchsorted(offsets, anchors, side="right") - 1
            keys.append(hashes[anchors]), rows.append(first + row), places.append(anchors - offsets[row])
        return np.concatenate(keys), np.concatenate(rows), np.concatenate(places)

    def units(batch: pa.RecordBatch, row: np.ndarray, at: np.ndarray) -> pa.Table:
        out = []
        whole = text_buffer(batch.column("text"))[1]
        known = np.unique(whole[row] + at)
        for first, data, offsets in blocks_of(batch.column("text")):
            starts, owner, hashes = owners(data, offsets, length)
            if not len(starts):
                continue
            new = np.flatnonzero(np.diff(owner, prepend=-1))
            ends = starts[np.append(new[1:], len(starts)) - 1] + length
            begins, anchors = starts[new], owner[new]
            chosen = np.isin(anchors + whole[first], known)
            begins, ends, keys, reach = begins[chosen], ends[chosen], hashes[anchors[chosen]], (anchors - begins)[chosen]
            own = np.searchsorted(offsets, begins, side="right") - 1
            part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            order = np.argsort(part.astype(np.uint32), kind="stable")
            bounds = np.searchsorted(part[order], np.arange(parts + 1))
            raw, packer = data.tobytes(), zstandard.ZstdCompressor(level=1)
            for i in np.flatnonzero(np.diff(bounds)):
                some = order[bounds[i]: bounds[i + 1]]
                content = packer.compress(b"".join([raw[a:b] for a, b in zip(begins[some].tolist(), ends[some].tolist())]))
                places = places_of(batch, own[some] + first, begins[some] - offsets[own[some]])
                out.append((int(i), content, (ends - begins)[some].astype(np.int32).tobytes(), keys[some].tobytes(), reach[some].astype(np.int32).tobytes(), places.packed()))
        kinds = (pa.int32(), *[pa.binary()] * 5)
        return pa.table([pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)], names=["part", "units", "sizes", "keys", "anchors", "places"])

    def sort(table: pa.Table) -> pa.Table:
        unpacker = zstandard.ZstdDecompressor()
        codes, distinct = distinct_units((unpacker.decompress(units), np.frombuffer(sizes, np.int32)) for units, sizes in zip(table["units"].to_pylist(), table["sizes"].to_pylist()))
        keys, anchors = (np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in (("keys", np.uint64), ("anchors", np.int32)))
        unit, first, last = repeated_runs(codes, distinct, keys, anchors, length)
        places = Places.joined([Places.unpacked(p) for p in table["places"].to_pylist()])
        order = np.lexsort((places.at[unit] + first, places.row[unit]))
        unit, first, last = unit[order], first[order], last[order]
        spans = Places(places.ids, places.marks, np.repeat(places.row[unit], 2), (places.at[unit][:, None] + np.stack([first, last], 1)).ravel())
        rows = list(answered(spans, parts)) if len(unit) else []
        return pa.table([pa.array([p for p, _ in rows], pa.int32()), pa.array([b for _, b in rows], pa.binary())], names=["part", "places"])

    def cut(batch: pa.RecordBatch, row: np.ndarray, at: np.ndarray) -> pa.Table:
        data, offsets = text_buffer(batch.column("text"))
        begin, last = (offsets[row] + at).reshape(-1, 2).T
        gone = covered(begin, last - begin + length, len(data))
        new = gone & np.concatenate([[True], ~gone[:-1]]) if len(data) else gone
        full = np.flatnonzero(np.diff(offsets))
        new[offsets[full]] = gone[offsets[full]]
        removed, spans, raw = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, new, ~gone))
        kept = data[~gone].tobytes()
        return pa.table([batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(np.diff(removed), pa.int64()), pa.array(np.diff(spans), pa.int64()),
                         pa.array([kept[a:b] for a, b in zip(raw[:-1], raw[1:])], pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = identified(docs, doc_id, text)
    parts = 4 * part_count(texts)
    anchors = stored(repeated_places(texts, keys_of, anywhere, parts), "suffixes")
    shared = with_places(texts, anchors, parts, units, "part int, units binary, sizes binary, keys binary, anchors binary, places binary")
    repeats = stored(shared.groupBy("part").applyInArrow(sort, "part int, places binary"), "suffixes")
    return with_places(texts, repeats, parts, cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
