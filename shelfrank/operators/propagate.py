"""Multi-hop scores: push a weight vector through the matrix several times.

``s(t+1)[b] = sum over a of s(t)[a] * W[a, b]``.  Each step is a join of the
current vector with the matrix on the first book and an aggregate on the
second; the matrix is stored once in the shared folder, so the steps do not
rebuild it and share one shuffle of it.  Values stay exact: the scale grows by the matrix's
four places each step, and operands are narrowed so no product loses places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shelfrank.config import materialize

#: (vector type, matrix weight type) per step, so each product is exact in 38
#: digits: vectors below 10^20, 10^16 and 10^12, weights below 10^9; a value
#: beyond these bounds fails the job instead of losing digits
_STEP_TYPES = [
    (DecimalType(24, 4), DecimalType(13, 4)),   # s0 * W -> scale 8
    (DecimalType(24, 8), DecimalType(13, 4)),   # s1 * W -> scale 12
    (DecimalType(24, 12), DecimalType(13, 4)),  # s2 * W -> scale 16
]


def propagate(matrix: DataFrame, start: DataFrame, steps: int = 3) -> DataFrame:
    """``item_id, score`` after ``steps`` products of ``start (item_id, score)``
    with ``matrix``; books without a path are absent."""
    if steps > len(_STEP_TYPES):
        raise ValueError("at most {} steps keep exact decimals".format(len(_STEP_TYPES)))
    # every step has to read the same rows for the steps to share their shuffle
    stored = materialize(matrix.select("item_a", "item_b", "weight")).where("item_a IS NOT NULL AND item_b IS NOT NULL")
    vector = start
    for step in range(steps):
        vtype, wtype = _STEP_TYPES[step]
        joined = stored.join(vector.select(F.col("item_id").alias("item_a"), "score"), "item_a")
        vector = joined.groupBy(F.col("item_b").alias("item_id")).agg(
            F.sum(F.col("score").cast(vtype) * F.col("weight").cast(wtype)).alias("score"))
    return vector
