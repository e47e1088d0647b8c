"""Which places of which texts hold something that other places hold too.

Tasks reduce each place to a 64-bit key.  Keys are dealt out by value, so all
places with one key meet in one task, which answers for each place.  The
answers return to groups of texts, where they meet the texts again.

Keys travel in packed blocks instead of rows.  Each task first settles what it
can among its own texts and sends on only what others need to know: however
many texts share a passage, a task that receives it sees it once for each
slice of texts read.

There are more groups of keys the more texts there are, so blocks must not
describe every text again.  Where the ids of texts don't decide, a slice counts
as one long text, and a list of its texts, sent once, tells its places apart
when the answers are in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.texts import slices

#: bytes of text for each group of keys and of texts
PART_BYTES = 16 << 20

#: stands for a missing id, and so comes after all others
NO_ID = 2**63 - 1


def by_bytes(values: np.ndarray) -> bytes:
    """32-bit integers as their first bytes, then their second ones and so on, which packs small ones well."""
    return values.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes()


def from_bytes(data: bytes, size: int, start: int) -> np.ndarray:
    """What ``by_bytes`` made of ``size`` integers."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8, 4 * size, start).reshape(4, size).T).view(np.int32).ravel()


@dataclass
class Places:
    """Places in texts, by text: ``row`` indexes ``ids`` and ``marks``, which tell the texts apart."""

    ids: np.ndarray
    marks: np.ndarray
    row: np.ndarray
    at: np.ndarray

    def where(self, chosen: np.ndarray) -> Places:
        rows, row = np.unique(self.row[chosen], return_inverse=True)
        return Places(self.ids[rows], self.marks[rows], row, self.at[chosen])

    def packed(self) -> bytes:
        counts = np.bincount(self.row, minlength=len(self.ids)).astype(np.int32)
        parts = [np.array([len(self.ids), len(self.at)]), np.diff(self.ids, prepend=0), self.marks, counts]
        return zstandard.ZstdCompressor(level=1).compress(b"".join([*(p.tobytes() for p in parts), by_bytes(np.diff(self.at, prepend=0))]))

    @staticmethod
    def unpacked(block: bytes) -> Places:
        data = zstandard.ZstdDecompressor().decompress(block)
        texts, size = np.frombuffer(data, np.int64, 2)
        ids = np.cumsum(np.frombuffer(data, np.int64, texts, 16))
        marks, counts = np.frombuffer(data, np.int32, 2 * texts, 16 + 8 * texts).reshape(2, texts)
        at = np.cumsum(from_bytes(data, size, 16 + 16 * texts), dtype=np.int64)
        return Places(ids, marks, np.repeat(np.arange(texts), counts), at)

    @staticmethod
    def joined(blocks: list[Places]) -> Places:
        first = np.cumsum([0, *(len(b.ids) for b in blocks)])
        return Places(np.concatenate([b.ids for b in blocks]), np.concatenate([b.marks for b in blocks]),
                      np.concatenate([b.row + n for b, n in zip(blocks, first)]), np.concatenate([b.at for b in blocks]))


def in_earlier(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose key also stands in a text with a smaller id, and those that others need to know of."""
    order = np.argsort(keys)
    new = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]])) if len(keys) else np.zeros(0, int)
    least = np.empty(len(keys), np.int64)
    if len(keys):
        least[order] = np.repeat(np.minimum.reduceat(ids[order], new), np.diff(np.append(new, len(keys))))
    return ids > least, ids == least


def anywhere(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose key stands at another place too, and those that others need to know of: one of each key."""
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    known = np.zeros(len(keys), bool)
    known[first] = True
    return counts[inverse] > 1, known


def identified(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``doc_id``, ``id`` (never null), ``mark`` and ``text``; rows with one id but different texts differ in ``mark``."""
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    return rows.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.hash("doc_id", "text").alias("mark"), "text")


def part_count(docs: DataFrame) -> int:
    """Groups that hold about ``PART_BYTES`` of text each."""
    return (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 12


def places_of(batch: pa.RecordBatch, row: np.ndarray, at: np.ndarray) -> Places:
    return Places(batch.column("id").to_numpy(), batch.column("mark").to_numpy(), row, at)


def answered(places: Places, parts: int) -> Iterator[tuple[int, bytes]]:
    """Places in blocks by the group of their text."""
    part = np.mod(places.marks, parts)[places.row]
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    for i in np.flatnonzero(np.diff(bounds)):
        yield int(i), places.where(np.sort(order[bounds[i]: bounds[i + 1]])).packed()


def as_one(places: Places) -> tuple[Places, Places]:
    """The places of a slice as those of one long text, and the list of its texts: one place for each, by the room it takes."""
    bounds = np.searchsorted(places.row, np.arange(len(places.ids) + 1))
    room = np.zeros(len(places.ids), np.int64)
    full = np.flatnonzero(np.diff(bounds))
    room[full] = places.at[bounds[full + 1] - 1] + 1
    listed = Places(places.ids, places.marks, np.arange(len(room)), room)
    name = xxhash.xxh3_64_intdigest(b"".join(x.tobytes() for x in (places.ids, places.marks, room)))
    ids, marks = np.array([name], np.uint64).view(np.int64), np.array([name >> 32], np.uint32).view(np.int32)
    return Places(ids, marks, np.zeros(len(places.at), np.int64), (np.cumsum(room) - room)[places.row] + places.at), listed


def told_apart(table: pa.Table, parts: int) -> pa.Table:
    """Places of whole slices as places of their texts, by the lists of these."""
    listed = {(name, mark): Places.unpacked(texts) for name, mark, texts in zip(*(table[c].to_pylist() for c in ("slice", "mark", "texts"))) if texts is not None}
    found: dict[tuple[int, int], list[np.ndarray]] = {}
    for block in table["places"].to_pylist():
        if block is not None:
            places = Places.unpacked(block)
            for i, key in enumerate(zip(places.ids.tolist(), places.marks.tolist())):
                found.setdefault(key, []).append(places.at[places.row == i])
    out = []
    for key, at in found.items():
        texts, at = listed[key], np.unique(np.concatenate(at))
        ends = np.cumsum(texts.at)
        row = np.searchsorted(ends, at, side="right")
        out += answered(Places(texts.ids, texts.marks, row, at - (ends - texts.at)[row]), parts)
    return pa.table([pa.array([p for p, _ in out], pa.int32()), pa.array([b for _, b in out], pa.binary())], names=["part", "places"])


def repeated_places(texts: DataFrame, keys_of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]],
                    judge: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], parts: int, key_bytes: int = 7) -> DataFrame:
    """The places that ``judge`` picks, as blocks by the group of texts: ``part`` and ``places``.

    ``keys_of`` gives the keys of a slice of texts, the row of each and its
    place in the row's text, in that order.  A key keeps ``key_bytes`` of its
    bytes beside its group, and the number of groups grows with the data.
    """
    by_text = judge is in_earlier
    columns = [("part", pa.int32()), ("keys", pa.binary()), ("places", pa.binary()), ("slice", pa.int64()), ("mark", pa.int32()), ("texts", pa.binary())]

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, row, at = keys_of(batch.column("text"))
            places = places_of(batch, row, at)
            chosen, known = judge(keys, places.ids[row])
            rows = []
            if not by_text and len(keys):
                places, listed = as_one(places)
                name, mark = int(places.ids[0]), int(places.marks[0])
                rows.append((mark % parts, None, None, name, mark, listed.packed()))
            rows += [(part, None, block, None, None, None) for part, block in answered(places.where(chosen), parts)]
            kept = np.flatnonzero(known)
            part = ((keys[kept] >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            order = np.argsort(part.astype(np.uint32), kind="stable")
            bounds = np.searchsorted(part[order], np.arange(parts + 1))
            for i in np.flatnonzero(np.diff(bounds)):
                own = kept[order[bounds[i]: bounds[i + 1]]]
                rows.append((int(i), keys[own].view(np.uint8).reshape(-1, 8)[:, :key_bytes].tobytes(), places.where(own).packed(), None, None, None))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(columns)], names=[name for name, _ in columns])

    def answer(table: pa.Table) -> pa.Table:
        out, keys, places = [], [], []
        lists = table.filter(pa.compute.is_valid(table["texts"]))
        table = table.filter(pa.compute.is_valid(table["places"]))
        for packed, block in zip(table["keys"].to_pylist(), table["places"].to_pylist()):
            found = Places.unpacked(block)
            if packed is None:
                out += answered(found, parts)
                continue
            wide = np.zeros((len(packed) // key_bytes, 8), np.uint8)
            wide[:, :key_bytes] = np.frombuffer(packed, np.uint8).reshape(-1, key_bytes)
            keys.append(wide.view(np.uint64).ravel())
            places.append(found)
        if keys:
            together = Places.joined(places)
            out += answered(together.where(judge(np.concatenate(keys), together.ids[together.row])[0]), parts)
        found = pa.table([pa.array([p for p, _ in out], pa.int32()), pa.array([b for _, b in out], pa.binary())], names=["part", "places"])
        return found if by_text else pa.concat_tables([found, lists.drop_columns("keys")], promote_options="default")

    blocks = texts.select("id", "mark", "text").mapInArrow(asked, "part int, keys binary, places binary, slice long, mark int, texts binary").groupBy("part")
    if by_text:
        return blocks.applyInArrow(answer, "part int, places binary")
    answers = blocks.applyInArrow(answer, "part int, places binary, slice long, mark int, texts binary")
    return answers.groupBy("part").applyInArrow(lambda table: told_apart(table, parts), "part int, places binary")


def with_places(texts: DataFrame, blocks: DataFrame, parts: int, use: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Bring blocks of places back to their texts.

    ``use`` gets a slice of texts, with the row and the place of everything found in it.
    """
    def met(texts: pa.Table, blocks: pa.Table) -> pa.Table:
        found = Places.joined([Places.unpacked(b) for b in blocks["places"].to_pylist()]) if len(blocks) else None
        out = []
        for batch in slices(texts.combine_chunks().to_batches()):
            if found is None:
                row = at = np.zeros(0, np.int64)
            else:
                rows = {key: i for i, key in enumerate(zip(batch.column("id").to_pylist(), batch.column("mark").to_pylist()))}
                own = np.array([rows.get(key, -1) for key in zip(found.ids.tolist(), found.marks.tolist())], np.int64)[found.row]
                row, at = own[own >= 0], found.at[own >= 0]
                twins = [(i, rows[key]) for i, key in enumerate(zip(batch.column("id").to_pylist(), batch.column("mark").to_pylist())) if rows[key] != i]
                for i, same in twins:
                    at, row = np.append(at, at[row == same]), np.append(row, np.full((row == same).sum(), i))
            out.append(use(batch, row, at))
        return pa.concat_tables(out) if out else pa.Table.from_batches([], empty)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    empty = to_arrow_schema(StructType.fromDDL(schema))
    grouped = texts.withColumn("part", F.pmod("mark", F.lit(parts)))
    return grouped.groupBy("part").cogroup(blocks.groupBy("part")).applyInArrow(met, schema)
