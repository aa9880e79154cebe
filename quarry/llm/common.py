"""Shared pieces of the corpus operators: written intermediate tables and Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import fresh_path

# Whitespace that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"

# A group with more rows than this is compared in blocks, by several tasks.
BLOCK_ROWS = 2048


def write_stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and return that table.

    Later steps read the files, so a lost executor costs at most the tasks it
    was running, and steps that use the rows twice compute them once.
    """
    spark = df.sparkSession
    path = fresh_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``limit`` bytes in each; a longer value stands alone.

    At the end, memory that Arrow keeps for later goes back to the system, as
    the process may wait long for its next task.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        ends = pa.compute.cumulative_sum(pa.compute.fill_null(
            pa.compute.cast(pa.compute.binary_length(batch.column(column)), pa.int64()), 0)).to_numpy()
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(ends.searchsorted(base + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array, characters: np.ndarray | None = None) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Words of all texts (separated by ASCII white space) and their number per text; null has none.

    ``characters`` (see ``character_table``) first replaces every byte of the texts.
    """
    texts = texts.fill_null("")
    if characters is not None and len(texts):
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        held = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        texts = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(characters[held]))
    lists = pa.compute.ascii_split_whitespace(pa.compute.ascii_trim_whitespace(texts))
    counts = pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    words = lists.flatten()
    blank = pa.compute.equal(words, "").to_numpy(zero_copy_only=False)
    if blank.any():  # a text without words is split into one empty word
        counts -= np.bincount(np.repeat(np.arange(len(counts)), counts)[blank], minlength=len(counts))
        words = words.filter(pa.array(~blank))
    return words.dictionary_encode(), counts


def character_table(kept: str) -> np.ndarray:
    """What becomes of each UTF-8 byte: ``kept`` ASCII characters and all others stay, A to Z in lower case, the rest are spaces."""
    table = np.full(256, ord(" "), np.uint8)
    table[128:] = np.arange(128, 256)
    for character in kept:
        table[ord(character)] = ord(character.lower())
    return table


def spread_blocks(rows: DataFrame, keys: list[str], salt: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Let all rows with equal ``keys`` meet each other in groups of bounded size.

    A key with more than ``block_rows`` rows is cut into blocks by a hash of
    ``salt``, and its rows are repeated so that every two blocks share a group.
    Adds the row's ``block`` and its group's ``low`` and ``high`` block; rows
    whose key is theirs alone are left out.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / block_rows).cast("int")
    placed = rows.join(sizes, keys).withColumn("blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64(salt, F.lit("block")), F.col("blocks")).cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop(
        "size", "blocks", "other")


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Regroup rows sorted by integer ``keys`` so that no run of equal keys is cut.

    Yields batches with the positions at which runs start, and the batch's length at the end.
    """
    held = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        held = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        cuts = _run_starts(held, keys)
        if len(cuts) > 1:
            yield held.slice(0, cuts[-1]), cuts
            held = held.slice(cuts[-1])
    if held is not None:
        yield held, np.append(_run_starts(held, keys), held.num_rows)


def _run_starts(rows: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    columns = [rows.column(key).to_numpy(zero_copy_only=False) for key in keys]
    changed = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.append(0, np.flatnonzero(changed) + 1)


def spanning_links(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect all of ``size`` items that are near each other, directly or through others.

    ``near(item, others)`` tells which of ``others`` are near ``item``. Every
    item is reached at most once, so a dense group costs few comparisons.
    """
    left = np.arange(size)
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            found = near(at, left)
            if found.any():
                yield at, left[found]
                queue.extend(left[found])
                left = left[~found]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` is called so in any case."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def keep_best(docs: DataFrame, group: Callable[[DataFrame, str], DataFrame], order: list[Column]) -> DataFrame:
    """The row of ``docs`` that comes first by ``order`` in each of its groups.

    ``group`` takes the documents and the name of a column that numbers their
    rows, and returns the ``row`` and ``group`` of each. Rows are told apart by
    this number, so ids may be null or repeated.
    """
    number = free_name(docs, "_row")
    rows = write_stage(docs.withColumn(number, F.monotonically_increasing_id()), "rows")
    ranks = rows.select(F.col(number).alias("row"), F.struct(*order, F.col(number).alias("row")).alias("rank"))
    best = group(rows, number).join(ranks, "row").groupBy("group").agg(F.min("rank").alias("best"))
    kept = best.select(F.col("best.row").alias(number))
    dropped = write_stage(rows.select(number).join(kept, number, "left_anti"), "dropped")
    return rows.join(dropped, number, "left_anti").select(docs.columns)
