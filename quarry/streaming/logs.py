"""Log streams: levels keyed without state, and windowed counts per level.

Windows are event-time windows on the arrival timestamp, aligned to the Unix
epoch. A watermark bounds the state of sliding windows; counts for a window
are updated as late rows arrive until the watermark passes its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import text_before


def line_stream(spark: SparkSession, fmt: str = "socket", ts: str = "received_at", **options) -> DataFrame:
    """Unbounded text lines as ``received_at, value``.

    A socket source stamps each line with its arrival time; a file source
    (``fmt="text"`` with ``path=...``) gets the time its micro-batch runs.
    """
    reader = spark.readStream.format(fmt).options(**options)
    if fmt == "socket":
        return reader.option("includeTimestamp", True).load().select(F.col("timestamp").alias(ts), "value")
    return reader.load().select(F.current_timestamp().alias(ts), "value")


def stream_levels(stream: DataFrame, ts: str = "received_at", value: str = "value",
                  sep: str = ",") -> DataFrame:
    """``received_at, level``: each line keyed by its level, without state."""
    return stream.select(ts, text_before(F.col(value), sep).alias("level"))


def _windowed(stream: DataFrame, keys: list, ts: str, length: str, slide: str | None,
              watermark: str | None) -> DataFrame:
    if watermark:
        stream = stream.withWatermark(ts, watermark)
    window = F.window(ts, length, slide) if slide else F.window(ts, length)
    return (stream.groupBy(window.alias("window"), *keys).count()
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    *keys, "count"))


def sliding_level_counts(stream: DataFrame, ts: str = "received_at", length: str = "60 seconds",
                         slide: str = "10 seconds", watermark: str | None = "30 minutes") -> DataFrame:
    """Lines per level in every ``length`` window starting each ``slide``; late rows kept up to ``watermark``."""
    return _windowed(stream_levels(stream, ts), ["level"], ts, length, slide, watermark)


def tumbling_level_counts(stream: DataFrame, ts: str = "received_at", length: str = "10 seconds",
                          watermark: str | None = None) -> DataFrame:
    """Lines per level in consecutive ``length`` windows.

    Without a watermark every late row is counted and state keeps one row per
    (window, level); pass one to bound it on long-running streams.
    """
    return _windowed(stream_levels(stream, ts), ["level"], ts, length, None, watermark)


def message_volume(stream: DataFrame, ts: str = "received_at", length: str = "10 seconds",
                   watermark: str | None = None) -> DataFrame:
    """All lines per ``length`` window, whatever their content."""
    return _windowed(stream, [], ts, length, None, watermark)
