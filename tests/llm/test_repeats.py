"""Finding repeated places stays exact and evenly dealt out, however many texts share them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import repeats, suffix_repeats
from shelfrank.llm.repeats import Places


@pytest.mark.parametrize("size", range(2, 60))
def test_suffixes_are_in_order(size):
    symbols = np.random.default_rng(size).integers(1, 3, size)
    ranks = suffix_repeats.suffix_ranks(symbols, size)
    assert np.argsort(ranks, kind="stable").tolist() == sorted(range(size), key=lambda i: symbols[i:].tolist())


def test_anchors_are_dealt_out_evenly():
    data = np.random.default_rng(1).integers(97, 123, 100_000).astype(np.uint8)
    _, anchors, keys = suffix_repeats.owners(data, np.array([0, len(data)]), 200)
    group = (keys[np.unique(anchors)] >> np.uint64(32)) * np.uint64(8) >> np.uint64(32)
    counts = np.bincount(group.astype(int), minlength=8)
    assert counts.max() < 2 * counts.mean()


def test_many_surroundings_of_one_passage(monkeypatch):
    """Units of one anchor give the same runs whether they are sorted or compared by distance."""
    rng = np.random.default_rng(2)
    passage, units, anchors = b"abcdefgh", [], []
    for _ in range(300):
        before, after = (bytes(rng.integers(97, 99, rng.integers(3, 7)).astype(np.uint8)) for _ in range(2))
        units.append(before + passage + after)
        anchors.append(len(before))
    codes, distinct = suffix_repeats.distinct_units([(b"".join(units), np.array([len(u) for u in units]))])
    keys = np.ones(len(units), np.uint64)

    def found():
        return sorted(zip(*(x.tolist() for x in suffix_repeats.repeated_runs(codes, distinct, keys, np.array(anchors), 14))))

    by_order = found()
    monkeypatch.setattr(suffix_repeats, "SORTED_BYTES", 100)
    assert found() == by_order and by_order


def test_places_of_a_slice_return_to_their_texts():
    """Blocks don't grow with the number of texts, and the list of texts tells the places apart again."""
    rng = np.random.default_rng(3)
    places = Places(np.arange(500), rng.integers(-2**31, 2**31, 500).astype(np.int32), np.repeat(np.arange(500), 2), np.tile([0, 7], 500))
    whole, listed = repeats.as_one(places)
    chosen = np.arange(0, 1000, 3)
    block = whole.where(chosen).packed()
    assert len(block) < len(places.where(chosen).packed()) / 4
    table = pa.table({"places": [None, block], "slice": [int(whole.ids[0]), None], "mark": [int(whole.marks[0]), None], "texts": [listed.packed(), None]})
    back = [Places.unpacked(b) for b in repeats.told_apart(table, 5)["places"].to_pylist()]
    assert sorted((int(p.ids[r]), int(a)) for p in back for r, a in zip(p.row, p.at)) == [(int(places.row[i]), int(places.at[i])) for i in chosen]
