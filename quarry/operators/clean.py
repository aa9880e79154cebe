"""Fitting and applying fill values for missing data.

Fill values are fitted in one aggregate over the rows they are learnt from,
after the search for quantiles if there are any, and come back to the driver as one small row; applying them is a projection
with literals, so the rows being filled are never joined or shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.profile import quantile_picks


def fit_fills(df: DataFrame, greatest: list[str] = (), mode: list[str] = (),
              quantiles: dict[str, float] | None = None, mean: list[str] = ()) -> dict:
    """Fill value per column.

    ``greatest``: the greatest value (by value, not by frequency).
    ``mode``: the most frequent value, the smallest one on ties.
    ``quantiles``: the exact quantile ``p`` (a value present in the data).
    ``mean``: the mean. A column without any value gets ``None``.
    """
    exprs = [F.max(c).alias(c) for c in greatest]
    exprs += [F.mode(c, True).alias(c) for c in mode]
    targets = list((quantiles or {}).items())
    exprs += [pick.alias(c) for (c, _), pick in zip(targets, quantile_picks(df, targets))]
    exprs += [F.avg(c).alias(c) for c in mean]
    if not exprs:
        return {}
    return df.agg(*exprs).first().asDict()


def apply_fills(df: DataFrame, fills: dict) -> DataFrame:
    """Replace nulls with the fitted values; ``None`` leaves a column as it is.

    An integral column filled with a fractional value becomes double, so the
    value is not truncated.
    """
    replaced = {}
    for c, value in fills.items():
        if value is None:
            continue
        dtype = df.schema[c].dataType
        if isinstance(value, float) and isinstance(dtype, T.IntegralType):
            dtype = T.DoubleType()
        replaced[c] = F.coalesce(F.col(c).cast(dtype), F.lit(value).cast(dtype))
    return df.withColumns(replaced) if replaced else df


def fill_strings(df: DataFrame, value: str) -> DataFrame:
    """Replace nulls in every string column with ``value``; other columns are unchanged."""
    return df.na.fill(value)
