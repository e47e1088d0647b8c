"""Similar-books tables: the strongest cells of every matrix row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.numbers import to_units
from shelfrank.operators.scoring import top_k_per_profile


def item_neighbours_top_k(matrix: DataFrame, k: int = 10) -> DataFrame:
    """For every first book, its ``k`` heaviest cells to other books.

    Ranked by weight descending, ties by second book; the diagonal is left
    out.  Each row is cut to ``k`` inside every task before the shuffle.
    """
    off_diagonal = matrix.where(F.col("item_a") != F.col("item_b"))
    top = top_k_per_profile(off_diagonal, k, group="item_a", score="weight", item="item_b")
    return top.select("item_a", "rank", "item_b", "weight")


def named_neighbours(neighbours: DataFrame, books: DataFrame, names: DataFrame) -> DataFrame:
    """Neighbours of catalogue books only, with the names of both books."""
    in_catalogue = neighbours.join(books.select(F.col("item_id").alias("item_a")).distinct(), "item_a", "left_semi")
    na = names.select(F.col("item_id").alias("item_a"), F.col("name").alias("name_a"))
    nb = names.select(F.col("item_id").alias("item_b"), F.col("name").alias("name_b"))
    return (in_catalogue.join(na, "item_a", "left").join(nb, "item_b", "left")
            .select("item_a", "name_a", "rank", "item_b", "name_b", "weight"))


#: nine-digit groups after the point that tell any two different quotients of BIGINT sums apart
QUOTIENT_GROUPS = 5


def normalised_neighbours(matrix: DataFrame, k: int = 10) -> DataFrame:
    """For every first book, the ``k`` others with the greatest ``similarity``: their cell divided by their own row weight.

    Books whose row weight is zero or below are not listed.  Similarities are
    ranked by exact long division, ties by second book; only the returned value
    is a double.
    """
    rows = matrix.groupBy(F.col("item_a").alias("item_b")).agg(F.sum("weight").alias("row_weight")).where("row_weight > 0")
    cells = matrix.where("item_a != item_b").join(rows, "item_b").select(
        "item_a", "item_b", (F.col("weight").cast("double") / F.col("row_weight").cast("double")).alias("similarity"),
        to_units(F.col("weight")).cast("decimal(28,0)").alias("rest"), to_units(F.col("row_weight")).cast("decimal(19,0)").alias("by"))
    groups = ["digits{}".format(i) for i in range(QUOTIENT_GROUPS + 1)]
    for name in groups:
        cells = cells.withColumn(name, F.expr("CAST((rest - pmod(rest, by)) / by AS BIGINT)")).withColumn("rest", F.expr("CAST(pmod(rest, by) * 1000000000 AS DECIMAL(28,0))"))
    best = Window.partitionBy("item_a").orderBy(*map(F.desc, groups), "item_b")
    return cells.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_a", "rank", "item_b", "similarity")
