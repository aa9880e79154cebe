"""Keyed tables in hash buckets, of which a merge rewrites only those that it touches.

The catalogue holds a view over the folders of all buckets. A merge writes new
folders for the buckets that hold incoming keys and then replaces the view, in
one step of the catalogue: a query sees all of the old table or all of the new
one. A merge that fails leaves the view, and all files that it reads, as they
were. Folders that no view reads any more are left to the storage's own rules,
as queries may still be reading them. One merge at a time may run on a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import merge_by_key
from quarry.sources.tables import matching_paths

BUCKETS = 64

_EMPTY = "none"  # a folder without rows, which declares the columns


def create_keyed_table(df: DataFrame, name: str, keys: list[str], root: str, buckets: int = BUCKETS) -> None:
    """Write ``df``, which has one row per key, in ``buckets`` parts below ``root`` and call it ``name``.

    Choose ``buckets`` so that one of them, about ``1/buckets`` of the table, suits a task.
    """
    df.limit(0).write.parquet(f"{root}/{_EMPTY}")
    _publish(df, name, {"root": root, "keys": ",".join(keys), "buckets": str(buckets)},
             {_EMPTY: _EMPTY} | _write_buckets(df, keys, buckets, root))


def merge_into(spark: SparkSession, name: str, incoming: DataFrame) -> list[int]:
    """Replace or add the rows of ``incoming``, which has one row per key; returns the buckets rewritten.

    Columns that ``incoming`` lacks become null in its rows. Rows that the
    table already holds cause no write.
    """
    about, folders = _properties(spark, name)
    keys, buckets, columns = about["keys"].split(","), int(about["buckets"]), spark.table(name)
    touched = [str(row[0]) for row in incoming.select(_bucket(keys, buckets)).distinct().collect()]  # at most one per bucket
    if not touched:
        return []
    held = spark.read.schema(columns.schema).parquet(
        *[f"{about['root']}/{folders[b]}" for b in [_EMPTY, *touched] if b in folders])
    incoming = held.limit(0).unionByName(incoming, allowMissingColumns=True)
    changed = incoming.subtract(held).select(_bucket(keys, buckets)).distinct()
    changed = [str(row[0]) for row in changed.collect()]
    if changed:
        inside = _bucket(keys, buckets).isin([int(b) for b in changed])
        merged = merge_by_key(held.where(inside), incoming.where(inside), keys)
        _publish(columns, name, about, folders | _write_buckets(merged, keys, buckets, about["root"]))
    return sorted(map(int, changed))


def _bucket(keys: list[str], buckets: int):
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _write_buckets(df: DataFrame, keys: list[str], buckets: int, root: str) -> dict[str, str]:
    """Write rows to a new folder below ``root``, and return the part of each bucket that has any."""
    write = uuid.uuid4().hex
    df.withColumn("_bucket", _bucket(keys, buckets)).repartition("_bucket").write.partitionBy("_bucket").parquet(f"{root}/{write}")
    found = [path.rpartition("/")[2] for path in matching_paths(df.sparkSession, f"{root}/{write}/_bucket=*")]
    return {part.rpartition("=")[2]: f"{write}/{part}" for part in found}


def _publish(df: DataFrame, name: str, about: dict[str, str], folders: dict[str, str]) -> None:
    """Let ``name`` read these folders from now on."""
    columns = ", ".join(f"`{c}`" for c in df.columns)
    notes = about | {f"bucket.{bucket}": path for bucket, path in folders.items()}
    listed = ", ".join(f"'{key}' = '{value}'" for key, value in notes.items())
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ({listed}) AS "
                        f"SELECT {columns} FROM parquet.`{about['root']}/{{{','.join(folders.values())}}}`")


def _properties(spark: SparkSession, name: str) -> tuple[dict[str, str], dict[str, str]]:
    """What the table was made with, and the folder of each bucket below its root."""
    notes = {row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return {key: notes[key] for key in ("root", "keys", "buckets")}, {
        key.removeprefix("bucket."): path for key, path in notes.items() if key.startswith("bucket.")}
