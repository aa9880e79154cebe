"""Relational building blocks: distinct-pair popularity, keyed counts, cross-tables, merges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_rows(name: str = "count") -> Column:
    return F.count(F.lit(1)).alias(name)


def popularity(views: DataFrame, items: DataFrame, user: str, item: str, group: str,
               out: str = "views") -> DataFrame:
    """Distinct (user, item) pairs per group of the item catalogue.

    A user who saw two items of a group counts twice; one who saw an item ten
    times counts once. Views of unknown items and items without a group drop
    out in the inner join. Pairs are counted per item, with partial aggregates
    in every task, so the join sees one row per item however skewed the views are.
    """
    pairs = views.where(F.col(item).isNotNull()).select(user, item).distinct()
    counts = pairs.groupBy(item).agg(count_rows("_pairs"))
    catalogue = items.where(F.col(group).isNotNull()).select(item, group)
    return counts.join(catalogue, item).groupBy(group).agg(F.sum("_pairs").alias(out))


def count_by(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Rows per key combination; a null key is its own group."""
    return df.groupBy(*keys).agg(count_rows(name))


def pivot_count(df: DataFrame, row: str | Column, col: str, values: list) -> DataFrame:
    """Cross-table of row counts; a cell with no rows is null.

    ``values`` is required so the column set is fixed and no extra job is run
    to discover it.
    """
    return df.groupBy(row).pivot(col, values).count()


def grid_count(df: DataFrame, row: str, col: str, name: str = "count") -> DataFrame:
    """Counts for every pair of the distinct non-null values of ``row`` and ``col``, zeros included.

    The pairs are a Cartesian product of the two lists of distinct values, made
    partition by partition, so neither list passes through the driver.
    """
    counts = (df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
              .groupBy(row, col).agg(count_rows("_count")))
    rows, cols = (df.where(F.col(c).isNotNull()).select(c).distinct() for c in (row, col))
    grid = rows.hint("shuffle_replicate_nl").crossJoin(cols)
    return grid.join(counts, [row, col], "left").select(
        row, col, F.coalesce("_count", F.lit(0)).cast("long").alias(name))


def distinct_sorted(df: DataFrame, col: str, descending: bool = True) -> DataFrame:
    order = F.desc(col) if descending else F.asc(col)
    return df.select(col).distinct().orderBy(order)


def value_ranks(df: DataFrame, value: str, name: str, order: Column) -> DataFrame:
    """``value`` and its rank from 1 in ``order``, ties sharing one; nulls have none.

    Rows are counted per distinct value first, and only those counts are put in one order.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(count_rows("_n"))
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(value, (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).alias(name))


def top_rows(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows in ``order``; planned as a per-partition top-k, not a full sort."""
    return df.orderBy(*order).limit(n)


def merge_by_key(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Union of two keyed tables where the right side wins every key it holds.

    Columns missing from the right side come out null for its rows.
    """
    kept = left.join(right.select(*keys), keys, "left_anti")
    return kept.unionByName(right, allowMissingColumns=True)


def intersect_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows present in both tables."""
    return left.intersect(right)
