"""Course popularity kept current over a stream of chapter views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def streaming_popularity(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """``course_id, views``: distinct (user, chapter) pairs per course, updated per batch.

    De-duplication state holds every pair seen so far, so a pair repeated in a
    later batch is not counted again; the state lives in the checkpoint and
    survives restarts. For very large state use the RocksDB state store
    (``spark.sql.streaming.stateStore.providerClass``). The catalogue is a
    static table joined to each batch.
    """
    pairs = (views.where(F.col("chapter_id").isNotNull()).select("user_id", "chapter_id")
             .dropDuplicates(["user_id", "chapter_id"]))
    catalogue = chapters.where(F.col("course_id").isNotNull()).select("chapter_id", "course_id")
    return pairs.join(catalogue, "chapter_id").groupBy("course_id").agg(F.count(F.lit(1)).alias("views"))
