"""SQL views: session-scoped and application-wide."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_view(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword, then run ``query``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def global_view(df: DataFrame, name: str) -> str:
    """Publish ``df`` to every session of the application; returns the qualified name."""
    df.createOrReplaceGlobalTempView(name)
    db = df.sparkSession.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return f"{db}.{name}"
