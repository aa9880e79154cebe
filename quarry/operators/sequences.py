"""Ordered computations within keys: running totals, prefix paths and folds.

Each needs a total order within its key; rows of one key are sorted in one
task (with spilling), so the cost per key is bounded by the key's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _window(keys: list[str], order: list[str | Column]) -> Window:
    return Window.partitionBy(*keys).orderBy(*order)


def running_total(df: DataFrame, keys: list[str], order: list[str | Column], col: str,
                  seed: int = 0, null_as_zero: bool = True, out: str = "running_total") -> DataFrame:
    """``seed`` plus the sum of ``col`` over this row and all earlier rows of its key."""
    value = F.coalesce(F.col(col), F.lit(0)) if null_as_zero else F.col(col)
    frame = _window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.lit(seed) + F.sum(value).over(frame))


def running_concat(df: DataFrame, keys: list[str], order: list[str | Column], col: str,
                   seed: str = "", sep: str = "", reverse: bool = False,
                   out: str = "path") -> DataFrame:
    """Concatenation of ``col`` from the first row of the key up to this one.

    With ``reverse`` the path runs from this row to the last one and the seed
    goes at the end. Output size grows with the square of the key's size.
    """
    w = _window(keys, order)
    frame = (w.rowsBetween(Window.currentRow, Window.unboundedFollowing) if reverse
             else w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = F.array_join(F.collect_list(col).over(frame), sep)
    path = F.concat(joined, F.lit(seed)) if reverse else F.concat(F.lit(seed), joined)
    return df.withColumn(out, path)


def ordered_fold(df: DataFrame, keys: list[str], order: list[str | Column], col: str) -> DataFrame:
    """Folds of the non-null values m1..mn of each key, in order.

    ``total`` = m1 + ... + mn; ``left_difference`` = ((m1 - m2) - m3) ... - mn
    = 2 m1 - total; ``right_difference`` = m1 - (m2 - (... - mn)), the sum
    with alternating signs. The fold is rewritten as sums so it runs as one
    aggregate after numbering the rows.
    """
    m = F.col(col).cast("long")
    numbered = (df.where(F.col(col).isNotNull())
                .withColumn("_rn", F.row_number().over(_window(keys, order))))
    first = F.sum(F.when(F.col("_rn") == 1, m))
    total = F.sum(m)
    alternating = F.sum(F.when(F.col("_rn") % 2 == 1, m).otherwise(-m))
    return numbered.groupBy(*keys).agg(
        total.alias("total"), (2 * first - total).alias("left_difference"),
        alternating.alias("right_difference"))
