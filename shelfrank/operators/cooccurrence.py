"""The preference-weighted co-occurrence matrix.

``W[a, b]`` sums the preference of the second entry over all ordered pairs of
two different entry rows of one list whose books are ``a`` and ``b``.  The
matrix is asymmetric, is not a count, and a book listed twice in one list
pairs with itself and gets a diagonal cell.

Pairs are never materialised one by one.  With ``n_L(x)`` the number of
entries of book ``x`` in list ``L`` and ``s_L(x)`` the sum of their
preferences, the pairs of ``L`` contribute

    (n_L(a) - [a = b]) * s_L(b)            whenever that factor is > 0

to ``W[a, b]``.  So each list is first reduced to one row per distinct book
(a partial + final aggregate), then the reduced rows are joined with
themselves on the list.  Cells are summed with a partial aggregate right after
the join, before the next shuffle.  Two different books pair with each other in
both directions, so for the whole matrix they are joined and sent once, as one
row with the sums of both cells, which part again after the last aggregate.

All sums run on BIGINT counts of 10^-4 (exact; an overflow fails the job
under ANSI mode) and become DECIMAL(38,4) once per cell.

Long lists are the skew of this job: a list of ``m`` books yields ``m * m``
joined rows in the task that owns it.  Each list is therefore cut into
``k = ceil(m / block_items)`` hash blocks of its books, and the self-join runs
on ``(list, block of a, block of b)``: the a-side row of a book is copied to
the ``k`` b-blocks and the b-side row to the ``k`` a-blocks, so every pair of
books of the list meets exactly once and no task holds more than about
``block_items ** 2`` pairs.  Short lists have ``k = 1`` and are not copied.
Nothing is dropped or capped.

Even short lists give many more pairs than rows.  Their join keeps all shuffle
partitions: merged by the size of its input, as Spark does by itself, one task
would hold ever more cells as the lists grow in number.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank import schemas
from shelfrank.functions.numbers import from_units, to_units

#: books per block of a long list; a block pair joins at most this squared
DEFAULT_BLOCK_ITEMS = 2048


def list_item_stats(entries: DataFrame, keys=("list_id",)) -> DataFrame:
    """One row per (list, book): ``n`` entry rows and ``s`` their preference
    sum, in units of 10^-4 (a BIGINT)."""
    return entries.groupBy(*keys, "item_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(to_units(F.col("pref"))).alias("s"),
    )


def _with_blocks(stats: DataFrame, block_items: int, keys=("list_id",)) -> DataFrame:
    """Attach the number of hash blocks ``k`` of each row's list and its block."""
    sizes = stats.groupBy(*keys).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(block_items)).cast("int").alias("k"))
    return (stats.join(sizes, list(keys))
            .withColumn("block", F.pmod(F.xxhash64("item_id"), F.col("k")).cast("int")))


def _restrict(df: DataFrame, items, column: str) -> DataFrame:
    if items is None:
        return df
    if isinstance(items, DataFrame):
        wanted = items.select(F.col(items.columns[0]).alias(column)).distinct()
        return df.join(wanted, column, "left_semi")
    return df.where(F.col(column).isin(list(items)))


def blocked_pairs(stats: DataFrame, source_items=None, block_items: int = DEFAULT_BLOCK_ITEMS,
                  keys=("list_id",)) -> DataFrame:
    """Join the per-(list, book) rows of each list with each other.

    Returns the list ``keys``, ``item_a, n_a, s_a, item_b, n_b, s_b``: one row per
    ordered pair of distinct-book rows of a list, including ``a = b``.  With
    ``source_items`` only rows whose first book is among them are produced;
    the second book still ranges over the whole list, so the rows of those
    books are complete.
    """
    keys = list(keys)
    blocked = _with_blocks(stats, block_items, keys)
    a_side = _restrict(blocked, source_items, "item_id")
    b_side = blocked
    a_side = a_side.select(
        *keys,
        F.col("item_id").alias("item_a"),
        F.col("n").alias("n_a"),
        F.col("s").alias("s_a"),
        F.col("block").alias("block_a"),
        F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("block_b"),
    )
    b_side = b_side.select(
        *keys,
        F.col("item_id").alias("item_b"),
        F.col("n").alias("n_b"),
        F.col("s").alias("s_b"),
        F.col("block").alias("block_b"),
        F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("block_a"),
    )
    on = keys + ["block_a", "block_b"]
    tasks = int(stats.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return a_side.repartition(tasks, *on).join(b_side.repartition(tasks, *on), on).select(
        *keys, "item_a", "n_a", "s_a", "item_b", "n_b", "s_b")


def cooccurrence(entries: DataFrame, source_items=None, block_items: int = DEFAULT_BLOCK_ITEMS,
                 with_pairs: bool = False, keys=("list_id",), copies: str | None = None) -> DataFrame:
    """The matrix ``(item_a, item_b, weight)`` of ``entries (list_id, item_id, pref)``.

    ``source_items`` (a list of ids or a one-column DataFrame) limits the
    result to the rows of those first books, with the same weights as in the
    full matrix; a literal list reaches the Parquet scan as a pushed filter.
    ``with_pairs`` adds ``pairs``, the number of entry pairs behind each cell.
    ``keys`` name the columns that identify a list; ``copies`` names a column,
    constant per list, that counts identical copies of the list, whose pairs
    all count.  Cells whose weights sum to zero or below stay.
    """
    keys = list(keys) + ([copies] if copies else [])
    if source_items is not None:
        # only lists holding a source book matter: find them from a scan that
        # carries the source filter, and drop every other list before any shuffle
        source_lists = _restrict(entries, source_items, "item_id").select(*keys).distinct()
        entries = entries.join(source_lists, keys, "left_semi")
    joined = blocked_pairs(list_item_stats(entries, keys), source_items, block_items, keys)
    same = F.col("item_a") == F.col("item_b")
    factor = F.col("n_a") - F.when(same, 1).otherwise(0)
    back = F.col("n_b")
    if copies:
        factor, back = factor * F.col(copies), back * F.col(copies)
    both_ways = source_items is None
    if both_ways:
        joined = joined.where(F.col("item_a") <= F.col("item_b"))
    sums = {"w": factor * F.col("s_b")}
    if both_ways:
        sums["back"] = back * F.col("s_a")
    if with_pairs:
        sums["pairs"] = factor * F.col("n_b")
    cells = (joined.where(factor > 0).select("item_a", "item_b", *[value.alias(name) for name, value in sums.items()])
             .groupBy("item_a", "item_b").agg(*[F.sum(name).alias(name) for name in sums]))
    pairs = ["pairs"] if with_pairs else []
    if both_ways:
        cell = F.struct("item_a", "item_b", "w", *pairs)
        mirrored = F.struct(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"), F.col("back").alias("w"), *pairs)
        cells = cells.select(F.explode(F.when(same, F.array(cell)).otherwise(F.array(cell, mirrored))).alias("cell")).select("cell.*")
    return cells.select("item_a", "item_b", from_units(F.col("w"), schemas.WEIGHT).alias("weight"), *pairs)


def item_pairs(entries: DataFrame, block_items: int = DEFAULT_BLOCK_ITEMS) -> DataFrame:
    """Every ordered pair of two different entry rows of one list.

    ``(list_id, item_a, item_b, pref_b)``: a list of ``n`` rows gives
    ``n(n-1)`` rows, and a repeated book pairs with itself.  The second entry
    keeps its own preference, so its rows are joined individually, while the
    first book is joined once per list with its row count and the pair is
    repeated ``n_a - [a = b]`` times.  The same blocking as the matrix keeps
    long lists spread over many tasks.
    """
    blocked = _with_blocks(list_item_stats(entries), block_items)
    a_side = blocked.select(
        "list_id", F.col("item_id").alias("item_a"), F.col("n").alias("n_a"),
        F.col("block").alias("block_a"),
        F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("block_b"))
    b_rows = entries.join(blocked.select("list_id", "item_id", "k", "block"), ["list_id", "item_id"])
    b_side = b_rows.select(
        "list_id", F.col("item_id").alias("item_b"), F.col("pref").alias("pref_b"),
        F.col("block").alias("block_b"),
        F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("block_a"))
    joined = a_side.join(b_side, ["list_id", "block_a", "block_b"])
    copies = F.col("n_a") - F.when(F.col("item_a") == F.col("item_b"), 1).otherwise(0)
    return (joined.where(copies > 0)
            .select("list_id", "item_a", "item_b", "pref_b",
                    F.explode(F.array_repeat(F.lit(0), copies.cast("int"))).alias("_copy"))
            .drop("_copy"))
