"""Parquet tables: batch and streaming readers, and table writers.

A table named ``name`` lives at ``<data_dir>/<name>.parquet``, which may be a
single file or a folder of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read a table with its declared schema when one is known."""
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a folder, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as an unbounded stream of rows.

    A folder table is watched for new part files. A single-file table is
    watched through its parent folder with a file-name filter, so files with
    the same name arriving in a new folder layout are still picked up.
    """
    schema = schema or TABLE_SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern with ``*``; none if there is no such folder."""
    fs, hpattern = _fs(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hpattern) or []]


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files in a folder."""
    fs, hpath = _fs(spark, path)
    return fs.getContentSummary(hpath).getLength()


def _versions(spark: SparkSession, root: str, committed_only: bool) -> list[int]:
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version=") and name[8:].isdigit():
            if not committed_only or fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append(int(name[8:]))
    return found


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Newest committed version of a versioned table: the highest ``version=N`` folder with ``_SUCCESS``."""
    versions = _versions(spark, root, committed_only=True)
    return max(versions) if versions else None


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version}"


def commit_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of a versioned table and return its path.

    The number follows every existing version folder, including one left
    without ``_SUCCESS`` by an interrupted write, which readers skip. Earlier
    versions stay untouched, so readers of the current version are never
    disturbed and a failed write leaves the current version in place.
    """
    versions = _versions(df.sparkSession, root, committed_only=False)
    return write_table(df, version_path(root, max(versions) + 1 if versions else 0))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a DataFrame as a Parquet table and return its path."""
    df.write.mode(mode).parquet(path)
    return path


def write_with_quarantine(df: DataFrame, ok, good: list, bad: list, path: str, keys: list[str] = (),
                          flag: str = "well_formed") -> tuple[DataFrame, DataFrame]:
    """Write accepted and rejected rows in one pass and return both tables.

    The rows are written once, partitioned by ``flag``: ``<path>/<flag>=true``
    holds ``keys`` and the ``good`` columns of accepted rows,
    ``<path>/<flag>=false`` holds ``keys`` and the ``bad`` columns (typically
    the raw text) of the rest. Columns of the other side are written as null,
    which Parquet stores almost for free.
    """
    from pyspark.sql import functions as F

    def named(cols):
        cols = [c if hasattr(c, "alias") else F.col(c) for c in cols]
        return cols, [df.select(c).columns[0] for c in cols]

    good_cols, good_names = named(good)
    bad_cols, bad_names = named(bad)
    if set(good_names) & set(bad_names) or set(keys) & set(good_names + bad_names):
        raise ValueError("accepted, rejected and key columns must have distinct names")
    is_ok = F.coalesce(ok, F.lit(False))
    staged = df.select(*keys, is_ok.alias(flag), *good_cols, *bad_cols)
    split = staged.select(*keys, flag, *[F.when(F.col(flag), F.col(n)).alias(n) for n in good_names],
                          *[F.when(~F.col(flag), F.col(n)).alias(n) for n in bad_names])
    split.write.mode("errorifexists").partitionBy(flag).parquet(path)
    spark = df.sparkSession
    accepted = _read_part(spark, f"{path}/{flag}=true", split.schema, [*keys, *good_names])
    rejected = _read_part(spark, f"{path}/{flag}=false", split.schema, [*keys, *bad_names])
    return accepted, rejected


def _read_part(spark: SparkSession, path: str, schema: T.StructType, cols: list[str]) -> DataFrame:
    """One partition folder of a table; an absent folder (no rows on that side) reads as empty."""
    fields = T.StructType([f for f in schema.fields if f.name in cols])
    if not is_directory(spark, path):
        return spark.createDataFrame([], fields)
    return spark.read.schema(fields).parquet(path).select(*cols)
