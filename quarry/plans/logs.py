"""Log line jobs: level counts in batch and cross-tables by hour.

A log line is ``LEVEL , <date text>``; the level is the trimmed text before
the first comma, kept exactly as written (``FETAL`` included). The streaming
forms of these jobs live in ``quarry.streaming.logs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import text_before
from quarry.operators.relational import pivot_count
from quarry.operators.relational import count_rows
from quarry.operators.text import level_count, tokens
from quarry.sources.tables import read_table

LEVELS = ["DEBUG", "INFO", "WARN", "ERROR", "FETAL"]


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def hour_of(ts: str) -> F.Column:
    """The instant truncated to its UTC hour, whatever the session time zone."""
    hour = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts)) / hour) * hour)


LOG_LEVEL_COUNT_SQL = """
SELECT trim(split_part(value, ',', 1)) AS level, count(*) AS count FROM log_lines GROUP BY 1
"""


def log_level_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per level over the whole table, case and spelling kept."""
    return level_count(_logs(spark, data_dir))


LOG_LONG_TOKENS_SQL = """
WITH t AS (
  SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS words
  FROM log_lines)
SELECT token, count(*) AS count FROM (SELECT unnest(words) AS token FROM t) WHERE length(token) > 1 GROUP BY token
"""


def log_long_tokens(spark: SparkSession, data_dir: str, longer_than: int = 1) -> DataFrame:
    """Occurrences of every space-separated token of the log lines longer than ``longer_than``.

    Drops the separators and one-letter tokens (such as the lone comma) and
    counts levels, weekdays, months and times alike.
    """
    words = tokens(_logs(spark, data_dir), out="token")
    return words.where(F.length("token") > longer_than).groupBy("token").agg(count_rows("count"))


HOURLY_LEVEL_PIVOT_SQL = "SELECT date_trunc('hour', received_at) AS hour, " + ", ".join(
    f"CAST(sum(CASE WHEN level = '{lv}' THEN 1 END) AS BIGINT) AS {lv}" for lv in LEVELS
) + (" FROM (SELECT received_at, trim(split_part(value, ',', 1)) AS level FROM log_lines)"
     " WHERE level IN (" + ", ".join(f"'{lv}'" for lv in LEVELS) + ") GROUP BY 1")


def hourly_level_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per arrival hour (rows) and level (columns); a level absent in an hour is null."""
    levels = (_logs(spark, data_dir)
              .select(hour_of("received_at").alias("hour"), text_before(F.col("value")).alias("level"))
              .where(F.col("level").isin(LEVELS)))
    return pivot_count(levels, "hour", "level", LEVELS)


# ---------------------------------------------------------------- streams

STREAM_LOG_LEVELS_SQL = "SELECT received_at, trim(split_part(value, ',', 1)) AS level FROM log_lines"


def _stream_paths(spark: SparkSession, label: str, output: str | None, checkpoint: str | None):
    from quarry.session import fresh_path

    output = output or fresh_path(spark, label)
    return output, checkpoint or fresh_path(spark, f"{label}-checkpoint")


def _log_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None):
    from quarry.sources.tables import stream_table

    return stream_table(spark, data_dir, "log_lines", max_files_per_trigger=max_files_per_trigger)


def stream_log_levels(spark: SparkSession, data_dir: str, output: str | None = None,
                      checkpoint: str | None = None, trigger: dict | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the log lines as a stream and key each by level (stateless), appending to ``output``.

    The run stops once the files present have been processed, in as many batches
    as ``max_files_per_trigger`` allows, and rerunning with the same checkpoint
    continues where the last run left off. A ``trigger`` such as
    ``{"processingTime": "10 seconds"}`` fires batches at regular times.
    """
    from quarry.streaming.logs import stream_levels
    from quarry.streaming.sinks import run_until_caught_up, start_append

    output, checkpoint = _stream_paths(spark, "stream_log_levels", output, checkpoint)
    keyed = stream_levels(_log_stream(spark, data_dir, max_files_per_trigger))
    run_until_caught_up(start_append(keyed, output, checkpoint, trigger), trigger)
    return spark.read.schema(keyed.schema).parquet(output)


def _windowed_job(spark, data_dir, build, keys, label, output, checkpoint, trigger, max_files_per_trigger):
    from pyspark.sql import types as T

    from quarry.streaming.sinks import latest_by_key, run_until_caught_up, start_update_log

    output, checkpoint = _stream_paths(spark, label, output, checkpoint)
    counts = build(_log_stream(spark, data_dir, max_files_per_trigger))
    run_until_caught_up(start_update_log(counts, output, checkpoint, keys, trigger), trigger)
    schema = T.StructType([*counts.schema.fields, T.StructField("batch_id", T.LongType())])
    return latest_by_key(spark, output, keys, schema).select(*counts.columns)


def _sliding_sql(length: int, slide: int) -> str:
    return (
        "WITH l AS (SELECT received_at, trim(split_part(value, ',', 1)) AS level, "
        f"CAST(floor(epoch_us(received_at) / {slide * 1_000_000}) AS BIGINT) * {slide * 1_000_000} AS b FROM log_lines), "
        f"w AS (SELECT level, make_timestamptz(b - k * {slide * 1_000_000}) AS window_start FROM l, "
        f"range(0, {length // slide}) r(k)) "
        f"SELECT window_start, window_start + INTERVAL {length} SECOND AS window_end, level, count(*) AS count "
        "FROM w GROUP BY 1, 2, 3")


STREAM_LEVEL_SLIDING_COUNT_SQL = _sliding_sql(60, 10)
STREAM_LEVEL_TUMBLING_COUNT_SQL = _sliding_sql(10, 10)
STREAM_MESSAGE_VOLUME_SQL = """
SELECT make_timestamptz(CAST(floor(epoch_us(received_at) / 10000000) AS BIGINT) * 10000000) AS window_start,
       make_timestamptz(CAST(floor(epoch_us(received_at) / 10000000) AS BIGINT) * 10000000 + 10000000) AS window_end,
       count(*) AS count
FROM log_lines GROUP BY 1, 2
"""


def stream_level_sliding_count(spark: SparkSession, data_dir: str, output: str | None = None,
                               checkpoint: str | None = None, trigger: dict | None = None,
                               watermark: str = "30 minutes",
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines per level over the last minute, sliding every 10 seconds, from the log stream.

    Micro-batches fire every 10 seconds (``trigger``) and the run stops once
    the rows present have been processed. The window runs on the arrival time
    with a watermark keeping rows up to ``watermark`` late. Each batch's
    updated counts go to an update log under ``output`` and the checkpoint
    carries the window state across restarts. Returns the current counts.
    """
    from quarry.streaming.logs import sliding_level_counts
    from quarry.streaming.sinks import TEN_SECONDS

    return _windowed_job(spark, data_dir, lambda s: sliding_level_counts(s, watermark=watermark),
                         ["window_start", "level"], "stream_level_sliding_count", output, checkpoint,
                         trigger or TEN_SECONDS, max_files_per_trigger)


def stream_level_tumbling_count(spark: SparkSession, data_dir: str, output: str | None = None,
                                checkpoint: str | None = None, trigger: dict | None = None,
                                watermark: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines per level in each 10-second interval of the log stream; late rows are counted."""
    from quarry.streaming.logs import tumbling_level_counts

    return _windowed_job(spark, data_dir, lambda s: tumbling_level_counts(s, watermark=watermark),
                         ["window_start", "level"], "stream_level_tumbling_count", output, checkpoint,
                         trigger, max_files_per_trigger)


def stream_message_volume(spark: SparkSession, data_dir: str, output: str | None = None,
                          checkpoint: str | None = None, trigger: dict | None = None,
                          watermark: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """All lines received per 10-second interval of the log stream."""
    from quarry.streaming.logs import message_volume

    return _windowed_job(spark, data_dir, lambda s: message_volume(s, watermark=watermark),
                         ["window_start"], "stream_message_volume", output, checkpoint,
                         trigger, max_files_per_trigger)


def sent_time(value) -> F.Column:
    """The instant written like ``Tue Mar 04 12:59:50 UTC 2025``, else null; the weekday is not checked."""
    form = r"^[A-Za-z]{3} ([A-Za-z]{3} [0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) UTC ([0-9]{4})\z"
    plain = F.regexp_replace(value, form, "$3 $1 $2 +0000")
    return F.when(value.rlike(form), F.try_to_timestamp(plain, F.lit("yyyy MMM dd HH:mm:ss xx")))


def stream_log_files(spark: SparkSession, path: str, output: str | None = None, checkpoint: str | None = None,
                     trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Turn text files of log lines into ``level, sent_at, detail`` rows while they arrive in the folder ``path``.

    A line with a valid time between its first and second comma is a message.
    All other lines go to the table's quarantine part, ``message=false``, with
    their text in ``line``. The file sink writes each batch in one step, and a
    run with the same checkpoint continues where the last one stopped, so no
    line is lost or doubled. Returns the messages so far.
    """
    from quarry.sources.text import split_fields
    from quarry.streaming.sinks import run_until_caught_up, start_append

    output, checkpoint = _stream_paths(spark, "stream_log_files", output, checkpoint)
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else spark.readStream
    line, fields = F.col("value"), split_fields(F.col("value"), ",")
    sent = sent_time(F.trim(F.get(fields, F.lit(1))))
    detail = F.when(F.size(fields) > 2, F.trim(F.array_join(F.slice(fields, 3, F.greatest(F.size(fields) - 2, F.lit(0))), ",")))
    parsed = reader.text(path).select(
        F.when(sent.isNotNull(), text_before(line)).alias("level"), sent.alias("sent_at"),
        F.when(sent.isNotNull(), detail).alias("detail"), F.when(sent.isNull(), line).alias("line"), sent.isNotNull().alias("message"))
    run_until_caught_up(start_append(parsed, output, checkpoint, trigger, partition_by=["message"]), trigger)
    return spark.read.schema(parsed.schema).parquet(output).where("message").select("level", "sent_at", "detail")
