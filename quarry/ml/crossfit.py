"""Linear models whose estimate for a row never uses the row's own target.

Rows are dealt into folds by a hash of their key, and each fold is estimated by
a model of the others. All sums behind the models are of whole numbers, so
they are exact and do not depend on the order of rows or on partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLDS = 5
SLOTS = 128  # categories share so many weights, by a hash of column and value
PENALTY = 3.0  # pulls weights towards zero as if so many rows said so


def cross_fitted(df: DataFrame, key: str, target: str, numbers: dict[str, float], categories: list[str]) -> DataFrame:
    """Add ``fitted``: a least-squares estimate of the whole-number ``target`` from the other folds.

    ``numbers`` names whole-number features, never null, with their usual size;
    ``categories`` may hold any text, also null or never seen before. Rows
    without a target are estimated but not learned from. The sums, one per
    fold and pair of weights, go to the driver whatever the number of rows.
    """
    size = 1 + len(numbers) + SLOTS
    slots = [F.pmod(F.crc32(F.concat(F.lit(f"{c}="), F.coalesce(F.col(c), F.lit("")))), F.lit(SLOTS)).cast("long") for c in categories]
    fold = F.pmod(F.xxhash64(F.lit("fold"), F.col(key)), F.lit(FOLDS)).cast("int").alias("_fold")
    inputs = F.array(*[F.col(c).cast("long") for c in numbers], *slots).alias("_inputs")

    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        given = batch.column("_inputs").flatten().to_numpy().reshape(batch.num_rows, -1)
        x = np.zeros((batch.num_rows, size))
        x[:, 0], x[:, 1:1 + len(numbers)] = 1, given[:, :len(numbers)]
        for slot in given[:, len(numbers):].T:
            x[np.arange(len(x)), 1 + len(numbers) + slot] += 1
        return x

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, size, size + 1), np.int64)
        for batch in batches:
            x, folds = matrix(batch), batch.column("_fold").to_numpy()
            both = np.column_stack([x, batch.column("_target").to_numpy()])
            for k in range(FOLDS):
                sums[k] += np.rint(x[folds == k].T @ both[folds == k]).astype(np.int64)
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells])], names=["cell", "n"])

    known = df.where(F.col(target).isNotNull()).select(fold, inputs, F.col(target).cast("double").alias("_target"))
    sums = np.zeros(FOLDS * size * (size + 1))
    for cell, n in known.mapInArrow(add_up, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        sums[cell] = n
    sums = sums.reshape(FOLDS, size, size + 1)
    scale = np.array([1.0, *numbers.values(), *[1.0] * SLOTS])
    weights = [np.linalg.solve(rest[:, :-1] / np.outer(scale, scale) + PENALTY * np.eye(size), rest[:, -1] / scale) / scale
               for rest in sums.sum(axis=0) - sums]

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fitted = (matrix(batch) * np.array(weights)[batch.column("_fold").to_numpy()]).sum(axis=1)
            kept = [name for name in batch.schema.names if name not in ("_fold", "_inputs")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(fitted)], names=[*kept, "fitted"])

    return df.select("*", fold, inputs).mapInArrow(estimate, df.select("*", F.lit(0.0).alias("fitted")).schema)
