"""Nearly equal vectors, found with navigable small-world graphs.

Distinct vectors are dealt out to shards, and each shard gets a layered graph:
every layer holds a sixteenth of the one below, and each vector links to near
ones that are not near each other.  The vectors of each shard are then looked
up in the graph of every shard, from the top layer down, with a beam of the
nearest vectors seen so far.  A sample of each lookup is audited against an
exhaustive comparison, and the beam widens until the audit finds next to
nothing missing.  Every link is confirmed by its cosine in double precision.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.components import components
from shelfrank.llm.storage import stored

#: vectors of a shard at most, and shards at least
SHARD_ROWS, SHARDS = 20_000, 8

#: each layer is so many times smaller than the one below
LAYER_STEP = 16

#: links of a vector in a layer, and the near vectors they are chosen from
LINKS, CHOICE = 24, 48

#: first width of the beam, vectors expanded at once, and share of audited links that must be found
BEAM, EXPANDED, RECALL = 48, 4, 0.995

#: queries handled together
BLOCK = 512


def best(scores: np.ndarray, count: int) -> np.ndarray:
    """Columns of the ``count`` largest scores of each row, largest first."""
    count = min(count, scores.shape[1])
    top = np.argpartition(-scores, count - 1, axis=1)[:, :count]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(scores, top, 1), axis=1), 1)


def spread_links(units: np.ndarray) -> np.ndarray:
    """For each vector, near ones that are nearer to it than to each other; others fill the rest."""
    size = len(units)
    out = np.zeros((size, min(LINKS, size - 1)), np.int32)
    for at in range(0, size, BLOCK):
        own = units[at: at + BLOCK]
        scores = own @ units.T
        scores[np.arange(len(own)), np.arange(at, at + len(own))] = -2
        near = best(scores, min(CHOICE, size - 1))
        score = np.take_along_axis(scores, near, 1)
        between = np.einsum("qid,qjd->qij", units[near], units[near], optimize=True)
        chosen = np.zeros(near.shape, bool)
        for i in range(near.shape[1]):
            chosen[:, i] = np.where(chosen[:, :i], between[:, i, :i], -2).max(axis=1, initial=-2) < score[:, i]
        out[at: at + len(own)] = np.take_along_axis(near, np.argsort(~chosen, axis=1, kind="stable"), 1)[:, : out.shape[1]]
    return out


class Graph:
    """Vectors in random order, so that the first ones make the upper layers, and the links of each layer."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray, vectors: np.ndarray, links: list[np.ndarray] | None = None):
        self.nodes, self.copies, self.vectors = nodes, copies, vectors
        exact = vectors.astype(np.float64)
        largest = np.abs(exact).max(axis=1, keepdims=True)
        self.exact = exact / largest / np.linalg.norm(exact / largest, axis=1, keepdims=True)
        self.units = self.exact.astype(np.float32)
        self.links = links if links is not None else self.layers()

    def layers(self) -> list[np.ndarray]:
        out, size = [], len(self.nodes)
        while size > LINKS:
            out.append(spread_links(self.units[:size]))
            size //= LAYER_STEP
        return out

    def packed(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, nodes=self.nodes, copies=self.copies, vectors=self.vectors, **{"links{}".format(i): x for i, x in enumerate(self.links)})
        return out.getvalue()

    @staticmethod
    def unpacked(data: bytes) -> Graph:
        held = np.load(io.BytesIO(data))
        return Graph(held["nodes"], held["copies"], held["vectors"], [held[n] for n in held.files if n.startswith("links")])

    def nearest(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """About the ``beam`` nearest vectors of each query; -1 fills missing ones."""
        top = len(self.nodes) // LAYER_STEP ** len(self.links) if self.links else len(self.nodes)
        found = best(queries @ self.units[:max(top, 1)].T, BEAM // 3)
        for level in reversed(range(len(self.links))):
            found = self.widened(queries, self.links[level], found, beam if level == 0 else BEAM // 3)
        return found

    def widened(self, queries: np.ndarray, links: np.ndarray, found: np.ndarray, beam: int) -> np.ndarray:
        """Follow links from the best vectors found until no better ones turn up."""
        count = len(queries)
        rows = np.arange(count)[:, None]
        seen = np.zeros((count, len(links) + 1), bool)
        ids = np.full((count, beam), -1, np.int32)
        ids[:, : found.shape[1]] = found[:, :beam]
        seen[rows, ids] = True
        scores = np.where(ids >= 0, np.einsum("qd,qkd->qk", queries, self.units[ids], optimize=True), -2).astype(np.float32)
        waiting = ids >= 0
        while True:
            ahead = np.where(waiting, scores, -3)
            going = np.flatnonzero(waiting.any(axis=1))
            if not len(going):
                return ids
            picks = best(ahead[going], EXPANDED)
            usable = np.take_along_axis(waiting[going], picks, 1)
            waiting[going[:, None], picks] = False
            sources = np.take_along_axis(ids[going], picks, 1)
            near = np.where(usable[:, :, None], links[sources], -1).reshape(len(going), -1)
            near.sort(axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[going[:, None], near]] = -1
            seen[going[:, None], near] = True
            score = np.where(near >= 0, np.einsum("qd,qkd->qk", queries[going], self.units[near], optimize=True), -2)
            every = np.concatenate([scores[going], score], axis=1)
            kept = best(every, beam)
            scores[going] = np.take_along_axis(every, kept, 1)
            ids[going] = np.take_along_axis(np.concatenate([ids[going], near], axis=1), kept, 1)
            waiting[going] = np.take_along_axis(np.concatenate([waiting[going], near >= 0], axis=1), kept, 1)


def exhaustive(graph: Graph, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a query and a vector at least as similar as ``least``, by comparing all."""
    pairs = [np.argwhere(queries[at: at + BLOCK] @ graph.exact.T >= least) + [at, 0] for at in range(0, len(queries), BLOCK)]
    return tuple(np.concatenate([np.zeros((0, 2), np.int64), *pairs]).T)


def looked_up(graph: Graph, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a vector at least as similar as ``least``; the beam widens until the audit passes."""
    sample = np.arange(0, len(queries), max(1, len(queries) // 128))
    wanted = len(exhaustive(graph, queries[sample], least)[0])
    audited = np.zeros(len(queries), bool)
    audited[sample] = True
    beam = BEAM
    while beam * LAYER_STEP < len(graph.nodes):
        query, found, full = [], [], []
        for at in range(0, len(queries), BLOCK):
            own = queries[at: at + BLOCK]
            ids = graph.nearest(own.astype(np.float32), beam)
            cosines = np.where(ids >= 0, np.einsum("qd,qkd->qk", own, graph.exact[ids], optimize=True), -2)
            linked = cosines >= least
            crowded = linked.all(axis=1)
            full.append(np.flatnonzero(crowded) + at)
            row, column = np.nonzero(linked & ~crowded[:, None])
            query.append(row + at)
            found.append(ids[row, column])
        full = np.concatenate(full)
        more, of = exhaustive(graph, queries[full], least)
        query, found = np.concatenate([*query, full[more]]), np.concatenate([*found, of])
        if audited[query].sum() >= RECALL * wanted:
            return query, found
        beam *= 2
    return exhaustive(graph, queries, least)


def spanning(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what all links ``a``, ``b`` connect: each node with the smallest it reaches."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        x, y = root(x), root(y)
        parent[max(x, y)] = min(x, y)
    return [(x, root(x)) for x in list(parent)]


def similar_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", least: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id``, the smallest id that links lead to, for every row.

    Two rows link if the cosine of their vectors is at least ``least``.  A vector
    that is null, empty or zero, or holds a null or a value that isn't finite,
    links with nothing, and vectors of different lengths don't link.  Equal
    vectors link with each other.  Rows without an id take no part.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    sound = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("vector", F.when(sound & F.col("vec_id").isNotNull(), F.col("vector")))
    rows = rows.withColumn("same", F.when(F.col("vector").isNotNull(), F.sha2(F.concat_ws(",", F.transform("vector", lambda x: (x + F.lit(0.0)).cast("string"))).cast("binary"), 256)))
    distinct = stored(rows.where("same IS NOT NULL").groupBy("same").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "vectors")
    shards = max(SHARDS, distinct.count() // SHARD_ROWS + 1)

    def built(table: pa.Table) -> pa.Table:
        order = np.argsort(table["mixed"].to_numpy())
        column = table["vector"].combine_chunks()
        stacked = column.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)
        graph = Graph(*(table[c].to_numpy()[order] for c in ("node", "copies")), stacked[order])
        return pa.table([table["size"][:1], table["shard"][:1], pa.array([graph.packed()], pa.binary())], names=["size", "shard", "graph"])

    dealt = distinct.select("node", "copies", "vector", F.size("vector").alias("size"), F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard"), F.xxhash64("same").alias("mixed"))
    graphs = stored(dealt.groupBy("size", "shard").applyInArrow(built, "size int, shard int, graph binary"), "vectors")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                own, other = (Graph.unpacked(batch.column(c)[i].as_py()) for c in ("own", "graph"))
                query, found = looked_up(other, own.exact, least)
                if batch.column("mine")[i].as_py() == batch.column("shard")[i].as_py():
                    pairs = np.unique(np.stack([np.minimum(query, found), np.maximum(query, found)], 1)[query != found], axis=0)
                    query, found = pairs[:, 0], pairs[:, 1]
                counts = [(own.nodes, np.bincount(query, other.copies[found], len(own.nodes))), (other.nodes, np.bincount(found, own.copies[query], len(other.nodes)))]
                links = spanning(own.nodes[query], other.nodes[found])
                nodes = np.concatenate([n for n, _ in counts] + [np.array([a for a, _ in links], np.int64)])
                near = np.concatenate([own.nodes, other.nodes, np.array([b for _, b in links], np.int64)])
                number = np.concatenate([c for _, c in counts] + [np.zeros(len(links))]).astype(np.int64)
                useful = (number > 0) | (nodes != near)
                yield pa.RecordBatch.from_arrays([pa.array(x[useful]) for x in (nodes, near, number)], names=["a", "b", "links"])

    own = graphs.select("size", F.col("shard").alias("mine"), F.col("graph").alias("own"), F.explode(F.sequence("shard", F.lit(shards - 1))).alias("shard"))
    found = stored(own.join(graphs, ["size", "shard"]).repartition(shards * (shards + 1) // 2, "size", "mine", "shard").mapInArrow(linked, "a long, b long, links long"), "vectors")
    groups = components(found.select("a", "b")).withColumnRenamed("node", "a")
    counts = found.groupBy("a").agg(F.sum("links").alias("links"))
    named = distinct.select("same", F.col("node").alias("a"), "copies").join(counts, "a", "left").join(groups, "a", "left").select(
        "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "a").alias("component"))
    return rows.join(named, "same", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
