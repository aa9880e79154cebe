"""Caller functions as SQL functions.

Prefer ``register_sql_function``: its body is a SQL expression that Catalyst
inlines and compiles, so filters stay in whole-stage code. Python functions
are registered as Arrow-batched pandas UDFs, never row at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def register_sql_function(spark: SparkSession, name: str, params: str,
                          returns: str, body: str) -> str:
    """Register a temporary SQL function, e.g. ``(id BIGINT) RETURNS BOOLEAN RETURN id < 5``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) "
              f"RETURNS {returns} RETURN {body}")
    return name


def register_vectorized(spark: SparkSession, name: str,
                        fn: Callable[..., pd.Series], return_type: T.DataType | str) -> str:
    """Register a pandas function (Series in, Series out) under ``name`` for SQL and ``call_udf``."""
    spark.udf.register(name, F.pandas_udf(fn, return_type))
    return name


def call(name: str, *cols: str | Column) -> Column:
    """Apply a registered function as a column."""
    return F.call_udf(name, *[F.col(c) if isinstance(c, str) else c for c in cols])


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
             schema: T.StructType | str) -> DataFrame:
    """Map or filter whole rows with a caller's pandas function, one Arrow batch at a time."""
    def batches(it):
        for pdf in it:
            yield fn(pdf)
    return df.mapInPandas(batches, schema)


def flag_rows(df: DataFrame, fn: Callable[[dict], list[str]], key: str, out: str) -> DataFrame:
    """``key`` and the texts that a caller's row function returns, for rows where it returns any."""
    def batches(it):
        for batch in it:
            found = [(row[key], names) for row in batch.to_pylist() if (names := fn(row))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in found], batch.schema.field(key).type),
                 pa.array([names for _, names in found], pa.list_(pa.string()))], names=[key, out])
    return df.mapInArrow(batches, T.StructType([df.schema[key], T.StructField(out, T.ArrayType(T.StringType()))]))
