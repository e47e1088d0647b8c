"""Shards of nearly equal size whose documents resemble each other.

A k-d tree over metadata splits the documents: each node is cut along its
widest dimension at the median weighted by bytes, until there are as many
leaves as shards.  A median is found digit by digit.  The documents of a node
are ordered by a 62-bit key; counting bytes by the key's leading digits tells
in which of them the median lies, and the next digits are counted only there.
Every step is a grouped sum over narrow rows, whatever the number of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.storage import stored

#: bits of a key: the value in its dimension, the text, the document
VALUE_BITS, TEXT_BITS, ID_BITS = 20, 21, 21

#: bits of the key settled in each step
DIGIT_BITS = (16, 16, 15, 15)

#: rows numbered together in one group
GROUP_ROWS = 20_000


def category(column: str) -> Column:
    """A fixed place from 0 to 1 for each value of a text column; null is 0."""
    return F.coalesce(F.pmod(F.xxhash64(column), F.lit(1 << 20)) / float(1 << 20), F.lit(0.0))


def magnitude(column: str | Column) -> Column:
    """The logarithm of a count; null counts as none."""
    return F.log1p(F.greatest(F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(0)), F.lit(0)).cast("double"))


def kd_shards(docs: DataFrame, dimensions: dict[str, Column], shards: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    ``size`` is the UTF-8 length of the text plus 1, so that empty and null
    texts count too.  ``dimensions`` are numeric expressions without nulls.
    Shard sizes differ by little more than a document at each split.  Rows with
    equal texts stand together in every order, and share a shard unless a
    median falls among them.  ``slot`` numbers the rows of a shard from 0
    without gaps.  Repeated rows are rows of their own.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    names = ["d{}".format(i) for i in range(len(dimensions))]
    rows = stored(docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"),
        *[value.cast("double").alias(name) for name, value in zip(names, dimensions.values())]), "shards")
    nodes = {0: shards}
    placed = rows.withColumn("node", F.lit(0))
    first = {0: 0}
    while any(leaves > 1 for leaves in nodes.values()):
        placed = split(placed, names, nodes)
        first = {child: first[node] + (nodes[node] // 2 if side else 0) for node in nodes for side, child in enumerate((2 * node + 1, 2 * node + 2))
                 if nodes[node] > 1 or not side}
        nodes = {child: (nodes[(child - 1) // 2] // 2 if child % 2 and nodes[(child - 1) // 2] > 1 else -(-nodes[(child - 1) // 2] // 2)) for child in first}
    placed = placed.withColumn("shard", lookup(first, "node").cast("int"))
    return numbered(placed.select("doc_id", "size", "text_crc32", "shard"))


def lookup(values: dict[int, int], key: str) -> Column:
    """``values[key]`` as an expression."""
    return F.element_at(F.map_from_arrays(F.array(*map(F.lit, values)), F.array(*(F.lit(v).cast("long") for v in values.values()))), F.col(key))


def split(placed: DataFrame, names: list[str], nodes: dict[int, int]) -> DataFrame:
    """Cut every node that holds more than one shard; node n becomes 2n + 1 and 2n + 2, a finished one 2n + 1."""
    bounds = [f(name).alias(f.__name__ + name) for name in names for f in (F.min, F.max)]
    stats = {r.node: r for r in placed.groupBy("node").agg(F.sum("size").alias("size"), *bounds).collect()}
    whole = {name: max([1e-12, max((s["max" + name] for s in stats.values()), default=0) - min((s["min" + name] for s in stats.values()), default=0)])
             for name in names}
    open_nodes = [n for n, leaves in nodes.items() if leaves > 1 and n in stats]
    if not open_nodes:
        return placed.withColumn("node", 2 * F.col("node") + 1)
    value = F.lit(0.0)
    for n in open_nodes:
        s = stats[n]
        widest = max(names, key=lambda name: (s["max" + name] - s["min" + name]) / whole[name])
        low, width = s["min" + widest], max(s["max" + widest] - s["min" + widest], 1e-12)
        value = F.when(F.col("node") == n, (F.col(widest) - low) / width).otherwise(value)
    key = (F.shiftleft(F.floor(value * ((1 << VALUE_BITS) - 1)).cast("long"), TEXT_BITS + ID_BITS)
           + F.shiftleft(F.shiftright("text_crc32", 32 - TEXT_BITS).cast("long"), ID_BITS) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << ID_BITS)))
    keyed = placed.withColumn("key", key)
    target = {n: stats[n].size * (nodes[n] // 2) / nodes[n] for n in open_nodes}
    before, prefix, left = dict.fromkeys(open_nodes, 0), dict.fromkeys(open_nodes, 0), VALUE_BITS + TEXT_BITS + ID_BITS
    for bits in DIGIT_BITS:
        known, left = left, left - bits
        digits = (keyed.where(F.shiftright("key", known) == lookup(prefix, "node")).where(F.col("node").isin(open_nodes))
                  .groupBy("node", F.shiftright("key", left).alias("digit")).agg(F.sum("size").alias("size")))
        running = digits.withColumn("upto", F.sum("size").over(Window.partitionBy("node").orderBy("digit")))
        wanted = F.lit(0.0)
        for n in open_nodes:
            wanted = F.when(F.col("node") == n, F.lit(float(target[n] - before[n]))).otherwise(wanted)
        found = running.where(F.col("upto") >= wanted).groupBy("node").agg(F.min_by(F.struct("digit", "size", "upto"), "digit").alias("at")).collect()
        for r in found:
            before[r.node] += r["at"].upto - r["at"].size
            prefix[r.node] = r["at"].digit
            last = r["at"].size
            if not left and target[r.node] - before[r.node] > last / 2:
                prefix[r.node] += 1
    right = F.coalesce(F.col("node").isin(open_nodes) & (F.col("key") >= lookup(prefix, "node")), F.lit(False))
    return stored(keyed.withColumn("node", 2 * F.col("node") + 1 + right.cast("int")).drop("key"), "shards")


def numbered(placed: DataFrame) -> DataFrame:
    """Add ``slot``: rows are numbered in groups of a shard, and each group starts where the groups before it end."""
    groups = placed.count() // GROUP_ROWS + 1
    rows = placed.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(groups)))
    order = Window.partitionBy("shard").orderBy("part")
    starts = rows.groupBy("shard", "part").agg(F.count("*").alias("n")).withColumn("before", F.sum("n").over(order) - F.col("n")).drop("n")
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    return rows.withColumn("place", place).join(starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot"))
