"""Hard negatives: vectors of another label that are nearly as close to an anchor as one of its own label.

All vectors are sorted along a Hilbert curve within their label and stored in
blocks of neighbours.  Each block keeps the least and greatest value of every
dimension, its zone map.  From that alone, interval arithmetic bounds the scores
that any of its vectors can reach with an anchor.  Anchors look for scores
within a window, so only blocks whose bounds meet the window are read.

Scores are inner products of whole numbers and exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.storage import stored

#: vectors of a block, anchors compared together, and zone maps checked together
BLOCK_ROWS, CHUNK_ROWS, PAGE_BLOCKS = 2048, 1024, 4096

#: dimensions that the curve runs through, and bits of each; together with the bits that tell equal vectors apart they fill a BIGINT
CURVE_DIMENSIONS, CURVE_BITS, TIE_BITS = 8, 7, 7

#: components count in steps of 1 / SCALE
SCALE = 256

QUERY = "query long, chunk int, own long, vector array<long>, label long, low long, high long"
ANY_SCORE = 2**62


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """How far along the Hilbert curve each row of ``cells`` lies; cells are whole numbers below 2^bits.

    From the highest bit down, each dimension either flips or swaps the lower
    bits of the first one, which turns the curve's pattern inside that cell.
    The Gray code of what remains, read across dimensions, is the place.
    """
    axes = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for axis in axes:
            flip = (axis >> bit & 1).astype(bool)
            swap = np.where(flip, 0, (axes[0] ^ axis) & lower)
            axes[0] ^= np.where(flip, lower, swap)
            axis ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= turn
    places = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            places = places << 1 | axis >> bit & 1
    return places


def stacked(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` with all rows of ``b``, exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    if most < ANY_SCORE:
        return a @ b.T
    raise OverflowError("inner products don't fit into 64 bits")


def score_bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product of each vector with any point between ``low`` and ``high`` of each block."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return products(up, low) + products(down, high), products(up, high) + products(down, low)


def whole_vectors(vectors: DataFrame, vec_id: str, vector: str, label: Column) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` in whole steps of every row that takes part; short vectors go on with zeros."""
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), label.cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(sound)
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE)))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    return rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("vector"))))


def in_blocks(rows: DataFrame) -> DataFrame:
    """Sort the rows along the curve and store them in blocks, the zone map beside the first row of each."""
    spread = rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("width"))
    widest = spread.orderBy(F.desc("width"), "at").limit(CURVE_DIMENSIONS).collect()
    at, mean, width = ([r[i] for r in widest] for i in range(3))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = (stacked(batch.column("vector"))[:, at] - np.array(mean)) / np.maximum(width, 1e-9) / 5 + 0.5
                places = hilbert_places(np.clip(values * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1), CURVE_BITS)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int64())], names=[*batch.schema.names, "place"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, waiting = TaskContext.get().partitionId() << 32, []

        def full(table: pa.Table) -> pa.RecordBatch:
            vectors, labels = stacked(table["vector"]), table["label"].to_numpy()
            zone = [{"low": vectors.min(0), "high": vectors.max(0), "first": labels.min(), "last": labels.max(), "rows": len(table)}] + [None] * (len(table) - 1)
            kind = pa.struct([("low", pa.list_(pa.int64())), ("high", pa.list_(pa.int64())), ("first", pa.int64()), ("last", pa.int64()), ("rows", pa.int64())])
            table = table.append_column("row", pa.array((block << 11) + np.arange(len(table)))).append_column("block", pa.array(np.full(len(table), block)))
            return table.append_column("zone", pa.array(zone, kind)).combine_chunks().to_batches()[0]

        for batch in batches:
            waiting.append(batch)
            while sum(b.num_rows for b in waiting) >= BLOCK_ROWS:
                table = pa.Table.from_batches(waiting)
                yield full(table.slice(0, BLOCK_ROWS))
                waiting, block = table.slice(BLOCK_ROWS).to_batches(), block + 1
        if sum(b.num_rows for b in waiting):
            yield full(pa.Table.from_batches(waiting))

    columns = "vec_id long, label long, vector array<long>, place long"
    tied = F.shiftleft("place", TIE_BITS) + F.pmod(F.xxhash64("vec_id"), F.lit(1 << TIE_BITS))
    ordered = rows.mapInArrow(placed, columns).withColumn("place", tied).repartitionByRange("label", "place", "vec_id").sortWithinPartitions("label", "place", "vec_id")
    zone = "zone struct<low: array<long>, high: array<long>, first: long, last: long, rows: long>"
    return stored(ordered.mapInArrow(cut, "{}, row long, block long, {}".format(columns, zone)), "vector_blocks")


def reads(queries: DataFrame, blocks: DataFrame, same: bool, most: int) -> DataFrame:
    """Each query beside every block that it must read."""
    zones = blocks.where("zone IS NOT NULL").select("block", "zone.*")
    pages = zones.count() // PAGE_BLOCKS + 1

    def chosen(zones: pa.Table, queries: pa.Table) -> pa.Table:
        low, high, label = (queries[c].to_numpy()[:, None] for c in ("low", "high", "label"))
        first, last = zones["first"].to_numpy(), zones["last"].to_numpy()
        if not len(zones) or not len(queries):
            return queries.slice(0, 0).drop_columns(["page"]).append_column("block", pa.array([], pa.int64()))
        least, greatest = score_bounds(stacked(queries["vector"]), stacked(zones["low"]), stacked(zones["high"]))
        if same:
            possible, only = (first <= label) & (label <= last), (first == label) & (label == last)
        else:
            possible, only = (first != label) | (label != last), (label < first) | (last < label)
        # a block that lies within the window with enough vectors, the anchor itself not counted, rules out all lower scores
        enough = only & (least >= low) & (greatest <= high) & (zones["rows"].to_numpy() > most)
        low = np.maximum(low, np.where(enough, least, -ANY_SCORE).max(axis=1, keepdims=True))
        query, zone = np.nonzero(possible & (greatest >= low) & (least <= high))
        return queries.take(query).drop_columns(["page"]).append_column("block", zones["block"].combine_chunks().take(pa.array(zone)))

    # every chunk of anchors is held against all zone maps, page by page
    every = F.explode(F.sequence(F.lit(0), F.lit(pages - 1)))
    chunks = queries.select(F.col("chunk").alias("for")).distinct().withColumn("page", every)
    paged = zones.withColumn("page", F.pmod(F.xxhash64("block"), F.lit(pages)).cast("int")).join(chunks, "page").withColumnRenamed("page", "of")
    return paged.groupBy("of", "for").cogroup(queries.withColumn("page", every).groupBy("page", "chunk")).applyInArrow(chosen, QUERY + ", block long")


def best_in_windows(queries: DataFrame, blocks: DataFrame, same: bool, most: int) -> DataFrame:
    """``query``, ``rank``, ``vec_id`` and ``score`` of the first ``most`` vectors of each query.

    A query takes vectors of its label if ``same``, else of all others, with
    scores from ``low`` to ``high``; the row ``own`` is left out.
    """
    wanted = stored(reads(queries, blocks, same, most), "vector_reads")

    def compared(block: pa.Table, queries: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        ids, labels, rows = (block[c].to_numpy() for c in ("vec_id", "label", "row"))
        own, first, anchor = np.unique(queries["own"].to_numpy(), return_index=True, return_inverse=True)
        asked = queries.take(pa.array(first))
        scores = products(stacked(asked["vector"]), stacked(block["vector"]))
        fits = (labels == asked["label"].to_numpy()[:, None]) == same
        scores = np.where(fits & (rows != own[:, None]), scores, -ANY_SCORE)
        order = np.argsort(-scores, axis=1, kind="stable")
        scores = np.take_along_axis(scores, order, 1)
        above = np.array([np.searchsorted(-scores[a], -high) for a, high in zip(anchor, queries["high"].to_numpy())], np.int64)
        at = above[:, None] + np.arange(most)
        query, place = np.nonzero((at < len(ids)) & (scores[anchor[:, None], np.minimum(at, len(ids) - 1)] >= np.maximum(queries["low"].to_numpy(), 1 - ANY_SCORE)[:, None]))
        at = at[query, place]
        return pa.table([queries["query"].combine_chunks().take(pa.array(query)), pa.array(ids[order[anchor[query], at]]), pa.array(scores[anchor[query], at])], names=["query", "vec_id", "score"])

    sent = blocks.select(F.col("block").alias("of"), "vec_id", "label", "vector", "row").join(wanted.select(F.col("block").alias("of"), F.col("chunk").alias("for")).distinct(), "of")
    found = sent.groupBy("of", "for").cogroup(wanted.groupBy("block", "chunk")).applyInArrow(compared, "query long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def mine(vectors: DataFrame, anchors: Column, label: Column, vec_id: str = "vec_id", vector: str = "embedding",
         positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    The positives of an anchor are the ``positives`` other rows of its label with
    the highest scores.  For each, the first ``negatives`` rows of other labels
    follow whose score is at most the positive's and at least ``least_percent``
    of it.  Higher scores come first, then smaller ids.  ``anchors`` says by the
    column ``vec_id`` which rows are anchors.

    A row whose id, label or vector is null, or whose vector holds a null or a
    value that isn't finite, takes no part.  Rows with equal ids are rows of their
    own.  Scores that don't fit into 62 bits fail the job.
    """
    blocks = in_blocks(whole_vectors(vectors, vec_id, vector, label))
    asking = blocks.where(anchors)
    chunks = asking.count() // CHUNK_ROWS + 1
    bounds = asking.select(F.percentile_approx("place", [i / chunks for i in range(1, chunks)] or [0.5])).first()[0] or []
    chunk = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<bigint>"), lambda b: b < F.col("place"))) if chunks > 1 else F.lit(0)
    asking = stored(asking.select("row", F.col("vec_id").alias("anchor_id"), "vector", "label", chunk.alias("chunk")), "vector_anchors")

    all_scores = asking.select(F.col("row").alias("query"), "chunk", F.col("row").alias("own"), "vector", "label", F.lit(1 - ANY_SCORE).alias("low"), F.lit(ANY_SCORE).alias("high"))
    near = best_in_windows(all_scores, blocks, True, positives).select(
        F.col("query").alias("row"), (F.col("query") * positives + F.col("rank") - 1).alias("query"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    near = stored(near.where("positive_score >= 0"), "vector_positives")
    low = F.expr("({} * positive_score + 99) div 100".format(least_percent))
    windows = asking.join(near, "row").select("query", "chunk", F.col("row").alias("own"), "vector", "label", low.alias("low"), F.col("positive_score").alias("high"))
    hard = best_in_windows(windows, blocks, False, negatives)
    return hard.join(near, "query").join(asking.select("row", "anchor_id"), "row").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
