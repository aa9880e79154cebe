"""Stream sinks and runners.

Aggregating streams run in update mode and append each micro-batch's changed
rows to ``<output>/batch_id=<n>``. A batch re-run after a failure reads the
same offsets and state version from the checkpoint and so writes the same
rows again; the current result takes, for every key, its row from the latest
batch, so a repeated batch changes nothing.

From time to time the current result is written as a snapshot,
``<output>/snapshots/upto=<n>/<attempt>``. Reading then starts from the newest
complete snapshot and needs only the batches after it, however long the stream
has run. A snapshot counts once its write has been committed, and an attempt
that was interrupted is never read. No file is deleted: batches up to the last
snapshot may be removed or archived by the rules of the storage.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.tables import folder_bytes, matching_paths

# A snapshot is due when the batches since the last one hold more than it does,
# so that a read costs at most about twice the current result. The number of
# batches to read also has bounds, below and above.
FEWEST_BATCHES, MOST_BATCHES = 10, 100

# By default a job consumes what is there (in as many batches as the source limits
# allow) and stops. It may fire a micro-batch at regular times instead.
DEFAULT_TRIGGER = {"availableNow": True}
TEN_SECONDS = {"processingTime": "10 seconds"}


def _writer(stream: DataFrame, checkpoint: str, trigger: dict | None, name: str | None):
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or DEFAULT_TRIGGER))
    return writer.queryName(name) if name else writer


def start_append(stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                 name: str | None = None, partition_by: list[str] = ()) -> StreamingQuery:
    """Append a stateless stream to a Parquet folder (exactly-once file sink)."""
    return (_writer(stream, checkpoint, trigger, name).format("parquet").option("path", output)
            .partitionBy(*partition_by).outputMode("append").start())


def start_update_log(stream: DataFrame, output: str, checkpoint: str, keys: list[str], trigger: dict | None = None,
                     name: str | None = None) -> StreamingQuery:
    """Run an aggregating stream in update mode, logging each batch's changed rows and taking snapshots when due."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").parquet(f"{output}/batch_id={batch_id}"))
        if snapshot_due(batch.sparkSession, output):
            write_snapshot(batch.sparkSession, output, keys)

    return _writer(stream, checkpoint, trigger, name).outputMode("update").foreachBatch(write_batch).start()


def log_parts(spark: SparkSession, output: str) -> tuple[str | None, dict[int, str]]:
    """The newest complete snapshot of an update log, if any, and the folders of the batches after it."""
    snapshots = {int(re.search(r"upto=(\d+)/", path)[1]): path.removesuffix("/_SUCCESS")
                 for path in matching_paths(spark, f"{output}/snapshots/upto=*/*/_SUCCESS")}
    last = max(snapshots, default=-1)
    batches = {int(path.rpartition("=")[2]): path for path in matching_paths(spark, f"{output}/batch_id=*")}
    return snapshots.get(last), {number: path for number, path in batches.items() if number > last}


def snapshot_due(spark: SparkSession, output: str) -> bool:
    """Whether reading the log's current result has come to cost more than it should."""
    snapshot, batches = log_parts(spark, output)
    if len(batches) < FEWEST_BATCHES:
        return False
    return snapshot is None or len(batches) >= MOST_BATCHES or (
        sum(folder_bytes(spark, path) for path in batches.values()) > folder_bytes(spark, snapshot))


def write_snapshot(spark: SparkSession, output: str, keys: list[str]) -> None:
    """Write the current result of an update log as a snapshot that later reads start from."""
    snapshot, batches = log_parts(spark, output)
    if batches:
        rows = _latest(_log(spark, snapshot, batches), keys)
        rows.write.parquet(f"{output}/snapshots/upto={max(batches)}/{uuid.uuid4().hex}")


def _log(spark: SparkSession, snapshot: str | None, batches: dict[int, str], schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*([snapshot] if snapshot else []), *batches.values())


def _latest(log: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, its row from the latest batch.

    A grouped ``max_by`` over the batch id, so each task reduces its own rows
    of a key before the shuffle; a key updated in every batch never gathers
    its whole history in one task.
    """
    values = [c for c in log.columns if c not in keys]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_latest")).select(*keys, "_latest.*")


def latest_by_key(spark: SparkSession, output: str, keys: list[str], schema=None) -> DataFrame:
    """The current result of an update log: for each key, its row from the latest batch.

    Reads the newest snapshot and the batches after it. With a ``schema``, a
    log that no batch has been written to yet is empty; one that cannot be
    read is an error.
    """
    snapshot, batches = log_parts(spark, output)
    if schema is not None and not snapshot and not batches:
        return spark.createDataFrame([], schema).drop("batch_id")
    return _latest(_log(spark, snapshot, batches, schema), keys).drop("batch_id")


def run_until_caught_up(query: StreamingQuery, trigger: dict | None) -> None:
    """Process everything that is there, also what waited behind an interrupted batch, then stop the query.

    The checkpoint lets a later run continue from there.
    """
    try:
        if (trigger or DEFAULT_TRIGGER).get("availableNow"):
            query.awaitTermination()
        else:
            query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
