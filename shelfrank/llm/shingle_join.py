"""Groups of nearly equal texts, joined on the Jaccard similarity of their word shingles.

Two texts can only reach the threshold if they share a shingle among the first
few of each, under any order of all shingles that both follow.  Several orders
are used.  All begin with the shingles that no other text holds: a text whose
first few are all such cannot match anything, and most texts end there.  The
rest follow by a different hash in each order.  Pairs are found by the first
order, and compared only if they meet under all others too.

Texts with equal sets stand for one another.  In large groups of near copies,
each text is first compared with the most typical one, which has the fewest
shingles of its own.  After that only pairs that are still in different groups
are left to compare, so a group doesn't cost the square of its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.llm.components import components
from shelfrank.llm.repeats import NO_ID, anywhere, identified, part_count, repeated_places, with_places
from shelfrank.llm.storage import stored
from shelfrank.llm.texts import LOWER, NOT_SPACE, mixed, slices, split_words, window_hashes

#: words of a shingle, and the least similarity of two linked texts in hundredths
SHINGLE, PERCENT = 5, 75

#: number of shingle orders under which a pair has to meet
ORDERS = 3

#: bytes of a shingle sent to find out whether other texts hold it; a false yes only leaves one more shingle to compare
KEY_BYTES = 4

#: bytes of text whose shingles are found at once
BLOCK_BYTES = 1 << 20

#: a set's sketch: 64 bits in each of these columns
SKETCH = ["bits_{}".format(i) for i in range(4)]


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle as a whole."""
    out = []
    for batch in slices([pa.record_batch([texts], ["text"])], most=BLOCK_BYTES):
        words = split_words(batch.column("text"), NOT_SPACE, LOWER)
        hashes = words.hashes()
        keys, starts = window_hashes(hashes, words.rows, size)
        bounds = np.searchsorted(starts, words.rows)
        for i, count in enumerate(words.counts.tolist()):
            if 0 < count < size:
                own = hashes[words.rows[i]: words.rows[i + 1]]
                out.append(window_hashes(own, np.array([0, count]), count)[0] + np.uint64(count))
            else:
                out.append(np.unique(keys[bounds[i]: bounds[i + 1]]))
    return out


def profiles(docs: DataFrame, doc_id: str, text: str, size: int, percent: int) -> DataFrame:
    """``doc_id``, ``id``, ``mark``, ``n``, a digest ``same`` of each text's set, and ``shared``.

    ``shared`` packs the shingles that other texts hold too, if they are enough
    for a match; else it is null.
    """
    def keys_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sets = shingle_sets(texts, size)
        counts = [len(s) for s in sets]
        first = np.cumsum([0, *counts])
        row = np.repeat(np.arange(len(sets)), counts)
        return np.concatenate([np.zeros(0, np.uint64), *sets]), row, np.arange(first[-1]) - first[row]

    def described(batch: pa.RecordBatch, row: np.ndarray, at: np.ndarray) -> pa.Table:
        sets = shingle_sets(batch.column("text"), size)
        order = np.argsort(row, kind="stable")
        bounds = np.searchsorted(row[order], np.arange(len(sets) + 1))
        same, shared = [], []
        for i, own in enumerate(sets):
            found = np.unique(at[order[bounds[i]: bounds[i + 1]]])
            same.append(int(mixed(own + np.uint64(len(own))).sum().astype(np.int64)) if len(own) else None)
            shared.append(own[found].tobytes() if len(own) and 100 * len(found) >= percent * len(own) else None)
        return pa.table([batch.column("doc_id"), batch.column("id"), batch.column("mark"), pa.array([len(s) for s in sets], pa.int64()),
                         pa.array(same, pa.int64()), pa.array(shared, pa.binary())], names=["doc_id", "id", "mark", "n", "same", "shared"])

    texts = identified(docs, doc_id, text)
    parts = 2 * part_count(texts)
    blocks = stored(repeated_places(texts, keys_of, anywhere, parts, KEY_BYTES), "shingles")
    return stored(with_places(texts, blocks, parts, described, "doc_id long, id long, mark int, n long, same long, shared binary"), "shingles")


def prefix(shared: np.ndarray, n: int, percent: int, ordering: int) -> np.ndarray:
    """The shared shingles among the first ``n - ceil(n * percent / 100) + 1`` of a set of ``n``, those held by no other text coming first."""
    return shared[np.argsort(mixed(shared + np.uint64(ordering)))[:max(0, len(shared) + 1 + -n * percent // 100)]]


def sketch(shared: np.ndarray) -> np.ndarray:
    """One bit for each value of the shingles' upper bits: whether an odd number of them has it.

    Two sketches differ in at most as many bits as their sets differ in shingles.
    """
    size = 64 * len(SKETCH)
    values = (shared >> np.uint64(32)).astype(np.int64) * size >> 32
    return np.packbits((np.bincount(values, minlength=size) & 1).astype(np.uint8)).view(np.int64)


def first_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles by which a set can match under the first order: ``shingle``, its ``place`` among them, the set's sketch, and all columns of ``sets`` but ``shared``."""
    rows = sets.drop("shared")
    schema = StructType.fromDDL("shingle long, place long, " + ", ".join(name + " long" for name in SKETCH)).fields + rows.schema.fields
    names = [field.name for field in schema]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = [np.frombuffer(packed, np.uint64) for packed in batch.column("shared").to_pylist()]
            firsts = [prefix(own, n, percent, 0) for own, n in zip(shared, batch.column("n").to_pylist())]
            row = pa.array(np.repeat(np.arange(len(firsts)), [len(f) for f in firsts]))
            sketches = np.array([sketch(own) for own in shared], np.int64).reshape(-1, len(SKETCH)).T
            place = pa.array(np.concatenate([np.zeros(0, np.int64), *(np.arange(len(f)) for f in firsts)]))
            shingles = pa.array(np.concatenate([np.zeros(0, np.uint64), *firsts]).view(np.int64))
            own = [pa.array(bits).take(row) for bits in sketches] + [batch.column(c).take(row) for c in names[2 + len(SKETCH):]]
            yield pa.RecordBatch.from_arrays([shingles, place, *own], names=names)

    return stored(sets.mapInArrow(listed, StructType(schema)), "shingles")


def can_link(percent: int, most: str = "least(a.m, b.m)") -> Column:
    """Whether the sets of ``a`` and ``b`` can reach the threshold if they have at most ``most`` shingles in common."""
    common = F.expr(most)
    return 100 * common >= percent * (F.col("a.n") + F.col("b.n") - common)


def most_common() -> str:
    """The most shingles that ``a`` and ``b`` can have in common if they first meet at their ``place``.

    Neither holds more of them than it has from that place on, and the bits in
    which their sketches differ stand for shingles that only one of them holds.
    """
    differing = " + ".join("bit_count(a.{0} ^ b.{0})".format(bits) for bits in SKETCH)
    return "least(a.m - a.place, b.m - b.place, (a.m + b.m - ({})) div 2)".format(differing)


def compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that meet under all other orders too and reach the threshold."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[int, tuple[np.ndarray, list[frozenset]]] = {}

            def described(node: int, n: int, packed: bytes) -> tuple[np.ndarray, list[frozenset]]:
                if node not in known:
                    shared = np.frombuffer(packed, np.uint64)
                    known[node] = shared, [frozenset(prefix(shared, n, percent, i).tolist()) for i in range(1, ORDERS)]
                return known[node]

            found = []
            for a, n_a, shared_a, b, n_b, shared_b in zip(*(batch.column(c).to_pylist() for c in ("a", "n_a", "shared_a", "b", "n_b", "shared_b"))):
                (x, firsts_x), (y, firsts_y) = described(a, n_a, shared_a), described(b, n_b, shared_b)
                if not any(p.isdisjoint(q) for p, q in zip(firsts_x, firsts_y)):
                    common = len(x) + len(y) - len(np.union1d(x, y))
                    if 100 * common >= percent * (n_a + n_b - common):
                        found.append({"a": a, "b": b})
            yield pa.RecordBatch.from_pylist(found, schema=fields)

    fields = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    side = lambda c: sets.select(F.col("node").alias(c), F.col("n").alias("n_" + c), F.col("shared").alias("shared_" + c))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(counted, "a long, b long")


def pairs_of(rows: DataFrame) -> DataFrame:
    """Each pair of the nodes ``a.node`` and ``b.node`` once, the smaller first."""
    return rows.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()


def copy_groups(docs: DataFrame, doc_id: str, text: str, size: int, percent: int) -> DataFrame:
    """What ``near_copies`` returns, with ``id`` and ``mark`` of each row and its ``group``, which is null for texts without words."""
    texts = profiles(docs, doc_id, text, size, percent)
    classes = texts.where("shared IS NOT NULL").groupBy(F.col("same").alias("node")).agg(F.min("n").alias("n"), F.min("shared").alias("shared"))
    sets = stored(classes.withColumn("m", (F.octet_length("shared") / 8).cast("long")), "shingles")

    # the most typical text of a group has the fewest shingles of its own; a second one is taken at random
    firsts = first_shingles(sets, percent)
    node = F.struct("node", "n", "m")
    hubs = firsts.groupBy("shingle").agg(F.max_by(node, F.struct(F.col("m") / F.col("n"), "node")).alias("typical"), F.min_by(node, F.xxhash64("node")).alias("other"))
    hubs = hubs.select("shingle", F.explode(F.array_distinct(F.array("typical", "other"))).alias("hub")).select("shingle", "hub.*")
    near = pairs_of(firsts.alias("a").join(hubs.alias("b"), "shingle").where((F.col("a.node") != F.col("b.node")) & can_link(percent)))
    near = stored(near, "shingles")
    links = stored(compared(near, sets, percent), "shingles")
    groups = components(links)

    # what is left: pairs in different components, at least one of them outside the typical text's
    grouped = sets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = first_shingles(grouped, percent)
    several = firsts.groupBy("shingle").agg(F.max_by("component", F.struct(F.col("m") / F.col("n"), "node")).alias("main"), F.min("component").alias("low"), F.max("component").alias("high"))
    several = several.where("low < high").select("shingle", "main")
    outside = firsts.join(several, "shingle").where("component <> main")
    rest = pairs_of(outside.alias("a").join(firsts.alias("b"), "shingle").where(
        (F.col("a.component") != F.col("b.component")) & ((F.col("b.component") == F.col("a.main")) | (F.col("a.node") < F.col("b.node"))) & can_link(percent, most_common())))
    more = compared(rest.join(near, ["a", "b"], "left_anti"), sets, percent)
    groups = components(links.union(more))

    least = texts.where("same IS NOT NULL").groupBy("same").agg(F.min("id").alias("least"))
    least = least.join(groups.withColumnRenamed("node", "same"), "same", "left").withColumn("component", F.coalesce("component", "same"))
    first = least.groupBy("component").agg(F.min("least").alias("first"))
    named = least.join(first, "component").select("same", "first", "component")
    component = F.coalesce("first", "id")
    return texts.join(named, "same", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(component < F.lit(NO_ID), component).alias("component_id"), "id", "mark", F.col("component").alias("group"))


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to, for every row.

    Words are set apart by ASCII white space and compared after lower-casing
    A-Z.  Two texts link if their shared shingles are at least ``percent``
    hundredths of all their shingles together.  A text without words has no
    shingles and no links.  Rows without an id can link others, but count as
    last; where nothing else is reached, ``component_id`` is null too.
    """
    return copy_groups(docs, doc_id, text, size, percent).select("doc_id", "n_shingles", "component_id")


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each group of near copies: that with the smallest id.

    Where rows share that id, the smallest hash of their texts decides, and of
    equal rows one stays.  Texts without words have no copies and all stay.
    """
    first = stored(copy_groups(docs, doc_id, text, size, percent).where("group IS NOT NULL").groupBy("group").agg(
        F.min(F.struct("id", "mark")).alias("first")).select(F.col("first.id").alias("_id"), F.col("first.mark").alias("_mark")), "shingles")
    key = F.col(doc_id).cast("long")
    worded = F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(key, F.lit(NO_ID)).alias("_id"), F.hash(key, F.coalesce(text, F.lit(""))).alias("_mark"), worded.alias("worded"))
    kept = rows.where("worded").join(first, ["_id", "_mark"], "left_semi").dropDuplicates(["_id", "_mark"])
    return kept.unionByName(rows.where("NOT worded")).select("row.*")
