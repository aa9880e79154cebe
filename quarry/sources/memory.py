"""Tables from driver-side values: small lookup tables and id ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def from_rows(spark: SparkSession, rows: list, schema: T.StructType | str) -> DataFrame:
    """A table from a small list of tuples under a declared schema."""
    return spark.createDataFrame(rows, schema)


def range_source(spark: SparkSession, start: int, end: int, partitions: int | None = None) -> DataFrame:
    """Long column ``id`` from ``start`` to ``end`` (exclusive), generated on the executors."""
    return spark.range(start, end, 1, partitions)
