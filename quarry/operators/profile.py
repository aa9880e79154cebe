"""Column profiles computed in a single aggregate pass each.

Every profile builds one aggregate row holding a struct per output row and
explodes it, so a table is scanned once however many columns are profiled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.relational import count_rows


def _explode_structs(df: DataFrame, structs: list[Column]) -> DataFrame:
    return df.agg(F.array(*structs).alias("_rows")).select(F.inline("_rows"))


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """``column, nulls``: null values per column, in column order."""
    cols = cols or df.columns
    structs = [F.struct(F.lit(c).alias("column"),
                        F.count_if(F.col(c).isNull()).alias("nulls")) for c in cols]
    return _explode_structs(df, structs)


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def describe_columns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """``column, dtype, count, mean, stddev, min, max`` per column.

    Numeric columns get the mean and sample standard deviation (null below two
    values); min and max are written as text, compared as text for strings.
    """
    cols = cols or df.columns
    structs = []
    for c in cols:
        dtype = df.schema[c].dataType
        numeric = _is_numeric(dtype)
        col = F.col(c)
        structs.append(F.struct(
            F.lit(c).alias("column"),
            F.lit(dtype.simpleString()).alias("dtype"),
            F.count(col).alias("count"),
            (F.avg(col) if numeric else F.lit(None).cast("double")).alias("mean"),
            (F.stddev_samp(col) if numeric else F.lit(None).cast("double")).alias("stddev"),
            F.min(col).cast("string").alias("min"),
            F.max(col).cast("string").alias("max"),
        ))
    return _explode_structs(df, structs)


def _as_text_long(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], cols, "column", "value")


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """``column, value, count`` for every value that occurs, null included, values as text."""
    return _as_text_long(df, cols).groupBy("column", "value").agg(count_rows("count"))


def category_index(df: DataFrame, cols: list[str]) -> DataFrame:
    """``column, value, index, count``: values numbered by falling frequency, ties by value.

    This is the order a frequency-ordered string indexer assigns; nulls are left out.
    """
    counts = value_counts(df, cols).where(F.col("value").isNotNull())
    rank = F.row_number().over(
        Window.partitionBy("column").orderBy(F.desc("count"), F.asc("value")))
    return counts.select("column", "value", (rank - 1).cast("int").alias("index"), "count")


def greatest_with_count(df: DataFrame, cols: list[str]) -> DataFrame:
    """``column, value, count``: each column's greatest non-null value and the rows holding it.

    Two passes: one aggregate finds the maxima, a second counts their rows.
    """
    maxima = df.agg(*[F.max(c).alias(c) for c in cols]).first().asDict()
    structs = []
    for c in cols:
        top = maxima[c]
        hits = F.count_if(F.col(c) == F.lit(top)) if top is not None else F.lit(0).cast("long")
        structs.append(F.struct(F.lit(c).alias("column"),
                                F.lit(None if top is None else str(top)).cast("string").alias("value"),
                                hits.alias("count")))
    return _explode_structs(df, structs)


def _pearson(y: str, x: str) -> Column:
    yd, xd = F.col(y).cast("double"), F.col(x).cast("double")
    return F.try_divide(F.regr_sxy(yd, xd), F.sqrt(F.regr_sxx(yd, xd) * F.regr_syy(yd, xd)))


def target_correlation(df: DataFrame, target: str, features: list[str],
                       absolute: bool = True, nulls: str = "pairwise") -> DataFrame:
    """``feature, abs_r`` (or ``r``): Pearson correlation of each feature with ``target``.

    ``nulls='pairwise'`` uses the rows where both values are present;
    ``nulls='zero'`` reads a missing value as 0. The result is null when
    either side is constant.
    """
    data = df
    if nulls == "zero":
        data = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                           for c in [target, *features]])
    name = "abs_r" if absolute else "r"
    structs = []
    for f in features:
        r = _pearson(target, f)
        structs.append(F.struct(F.lit(f).alias("feature"), (F.abs(r) if absolute else r).alias(name)))
    return _explode_structs(data, structs)


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """``col_a, col_b, r`` for every ordered pair, diagonal included, in one pass.

    Each task multiplies the matrix of its rows with itself, so the work per
    row stays small however many columns there are. A pair is measured on the
    rows that have both values. The result is exactly symmetric; the diagonal
    is 1, and a constant column has null everywhere.
    """
    numbers = df.select(*[F.col(f"`{c}`").cast("double").alias(f"c{k}") for k, c in enumerate(cols)])
    # Correlations do not change when columns are moved; near zero, their squares keep more digits. A few rows tell about where zero is.
    origin = np.array([value or 0.0 for value in numbers.limit(1000).agg(*map(F.avg, numbers.columns)).first()])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, sums, squares, products = np.zeros((4, len(cols), len(cols)))
        for batch in batches:
            known = np.column_stack([column.is_valid().to_numpy(zero_copy_only=False) for column in batch.columns]).astype(float)
            x = np.column_stack([column.fill_null(0.0).to_numpy() for column in batch.columns]) - origin
            x[known == 0] = 0
            both += known.T @ known
            sums += x.T @ known
            squares += (x * x).T @ known
            products += x.T @ x
        a, b = np.triu_indices(len(cols))
        parts = [both[a, b], sums[a, b], sums[b, a], squares[a, b], squares[b, a], products[a, b]]
        yield pa.RecordBatch.from_arrays([pa.array(part) for part in (a, b, *parts)], names=["a", "b", "n", "x", "y", "xx", "yy", "xy"])

    moments = numbers.mapInArrow(multiply, "a long, b long, n double, x double, y double, xx double, yy double, xy double")
    moments = moments.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in moments.columns[2:]])

    def spread(total: str, square: str) -> Column:
        value = F.col("n") * F.col(square) - F.col(total) ** 2
        return F.when(value > 1e-12 * F.col("n") * F.col(square), value)  # what is left of a constant column is rounding

    r = F.when(F.col("a") == F.col("b"), F.lit(1.0) * F.signum(spread("x", "xx"))).otherwise(
        (F.col("n") * F.col("xy") - F.col("x") * F.col("y")) / F.sqrt(spread("x", "xx") * spread("y", "yy")))
    name = lambda index: F.element_at(F.array(*map(F.lit, cols)), (index + 1).cast("int"))
    pair = lambda a, b: F.struct(name(F.col(a)).alias("col_a"), name(F.col(b)).alias("col_b"))
    ordered = F.when(F.col("a") == F.col("b"), F.array(pair("a", "b"))).otherwise(F.array(pair("a", "b"), pair("b", "a")))
    return moments.select(F.explode(ordered).alias("pair"), r.alias("r")).select("pair.*", "r")


# Exact quantiles are picked from at most so many values; the sketches that lead there have this accuracy.
VALUES_AT_ONCE = 100_000
SKETCH_ACCURACY = 10_000


def quantile_picks(df: DataFrame, targets: list[tuple[str, float]]) -> list[Column]:
    """Aggregates over ``df`` that give the exact quantiles ``(column, p)``: the smallest value v with at least a share ``p`` of the non-null values <= v.

    A sketch brackets each quantile between two values of the column. Counting
    the rows around them either settles it or leaves the values in between,
    which are bracketed again until few enough are left to pick from. Memory
    is bounded whatever the number of distinct values, and each round leaves
    about one value in thousands. The result is a value of the data, never
    interpolated, or null without any.
    """
    return [search.pick() for search in _narrow(df, [_QuantileSearch(df, column, p) for column, p in targets])]


class _QuantileSearch:
    """The values among which a quantile lies: those between two bounds, or a single one."""

    def __init__(self, df: DataFrame, column: str, p: float):
        self.column, self.type, self.share = column, df.schema[column].dataType, float(p)
        self.inside, self.rows, self.rank, self.value = F.col(f"`{column}`").isNotNull(), None, None, None

    def values(self) -> Column:
        return F.when(self.inside, F.col(f"`{self.column}`"))

    def bound(self, value) -> Column:
        return F.lit(value).cast(self.type)

    def open(self) -> bool:
        return self.value is None and (self.rows is None or self.rows > VALUES_AT_ONCE)

    def sketch(self) -> Column:
        """Rows left, and values just below and above the quantile."""
        margin = 2 / SKETCH_ACCURACY
        shares = [max(0.0, self.share - margin), min(1.0, self.share + margin)]
        return F.struct(F.count(self.values()), F.percentile_approx(self.values(), shares, SKETCH_ACCURACY))

    def counts(self, low, high) -> Column:
        """Rows up to the lower value, below the upper one, and up to it."""
        at, low, high = self.values(), self.bound(low), self.bound(high)
        return F.struct(F.count_if(at < low), F.count_if(at <= low), F.count_if(at < high), F.count_if(at <= high))

    def cut(self, low, high, counts) -> None:
        """Keep the part that holds the quantile."""
        under_low, to_low, under_high, to_high = counts
        at, low_bound, high_bound = F.col(f"`{self.column}`"), self.bound(low), self.bound(high)
        if under_low < self.rank <= to_low:
            self.value = low
        elif under_high < self.rank <= to_high:
            self.value = high
        else:
            part, before, end = next((part, before, end) for part, before, end in (
                (at < low_bound, 0, under_low), ((at > low_bound) & (at < high_bound), to_low, under_high),
                (at > high_bound, to_high, self.rows)) if before < self.rank <= end)
            self.inside, self.rows, self.rank = self.inside & part, end - before, self.rank - before
            self.share = (self.rank - 0.5) / self.rows

    def pick(self) -> Column:
        if self.value is not None:
            return self.bound(self.value)
        return F.get(F.array_sort(F.collect_list(self.values())), self.rank - 1)


def _narrow(df: DataFrame, searches: list[_QuantileSearch]) -> list[_QuantileSearch]:
    while left := [search for search in searches if search.open()]:
        found = df.agg(*[search.sketch() for search in left]).first()
        brackets = []
        for search, (rows, bracket) in zip(left, found):
            if search.rank is None:  # the share as written: 0.07 of 100 rows is 7
                search.rows, search.rank = rows, max(1, math.ceil(Fraction(repr(search.share)) * rows))
            if search.open():
                brackets.append((search, *bracket))
        if brackets:
            counts = df.agg(*[search.counts(low, high) for search, low, high in brackets]).first()
            for (search, low, high), found in zip(brackets, counts):
                search.cut(low, high, found)
    return searches


def exact_quantiles(df: DataFrame, cols: list[str], ps: list[float]) -> DataFrame:
    """``column, p, value`` for each column and share, value in the column's type."""
    targets = [(c, p) for c in cols for p in ps]
    structs = [F.struct(F.lit(c).alias("column"), F.lit(float(p)).alias("p"), pick.alias("value"))
               for (c, p), pick in zip(targets, quantile_picks(df, targets))]
    return _explode_structs(df, structs)


def approx_quantiles(df: DataFrame, col: str, ps: list[float], accuracy: int = 10000) -> DataFrame:
    """``p, value``: values whose rank is within ``1/accuracy`` of n of the exact rank.

    Uses a bounded-memory sketch merged across tasks. One row per share; the
    value is null when the column has no value.
    """
    shares = F.array(*[F.lit(float(p)) for p in ps])
    values = F.percentile_approx(col, [float(p) for p in ps], accuracy)
    padded = F.coalesce(values, F.array_repeat(F.lit(None).cast(df.schema[col].dataType), len(ps)))
    return (df.agg(F.arrays_zip(shares.alias("p"), padded.alias("value")).alias("_v"))
            .select(F.inline("_v"))
            .select(F.col("p"), F.col("value").cast(df.schema[col].dataType).alias("value")))
