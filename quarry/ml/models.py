"""Model fitting helpers: tuning on a validation split, weights and tree rules as tables."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml.features import persist_for_fitting, persisted, split_frames
from quarry.session import fresh_path


def grid(estimator: Estimator, **values) -> list:
    """The full product of the given parameter values, built once (no repeated settings)."""
    builder = ParamGridBuilder()
    for name, options in values.items():
        builder = builder.addGrid(estimator.getParam(name), list(options))
    return builder.build()


def tune(estimator: Estimator, param_grid: list, evaluator: Evaluator, train: DataFrame,
         train_ratio: float, seed: int = 42, parallelism: int | None = None,
         keys: list[str] | None = None):
    """Score every setting on one validation split of ``train``, then refit the best on all of it.

    Returns ``(best_model, best_params)``. With ``keys`` the validation rows
    are chosen by a seeded hash of the key columns in exact shares, so the
    choice does not depend on partitioning or row order; without them MLlib's
    ``TrainValidationSplit`` samples the rows. Settings are fitted
    concurrently (by default as many at once as there are settings or
    cores). Among equal scores the first setting in ``param_grid`` wins, so
    grids are listed simplest first.
    """
    if parallelism is None:
        parallelism = max(1, min(len(param_grid), train.sparkSession.sparkContext.defaultParallelism))
    if keys is None:
        search = TrainValidationSplit(estimator=estimator, estimatorParamMaps=param_grid,
                                      evaluator=evaluator, trainRatio=train_ratio, seed=seed,
                                      parallelism=parallelism)
        fitted = search.fit(train)
        scores = fitted.validationMetrics
        best = _best(scores, evaluator)
        return fitted.bestModel, {p.name: v for p, v in param_grid[best].items()}

    fit_rows, validation = split_frames(train, keys, (train_ratio, 1 - train_ratio), seed + 1)
    fit_rows, validation = persist_for_fitting(fit_rows), persist_for_fitting(validation)
    try:
        def score(params) -> float:
            return evaluator.evaluate(estimator.fit(fit_rows, params).transform(validation))

        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            scores = list(pool.map(score, param_grid))
    finally:
        fit_rows.unpersist()
        validation.unpersist()
    best = _best(scores, evaluator)
    return estimator.fit(train, param_grid[best]), {p.name: v for p, v in param_grid[best].items()}


def predictions_by_depth(model: Model, df: DataFrame, depths: list[int]) -> DataFrame:
    """Add a column ``depth_<d>`` for each depth: what the tree says if it is cut there.

    A tree grown no deeper than ``d`` splits its nodes just as a deeper one
    does, so it is the top of the deeper one: a row gets the prediction of the
    node at depth ``d`` above its leaf. The nodes, at most two to the power of
    the tree's depth, are read from the saved model.
    """
    path = fresh_path(df.sparkSession, "tree")
    model.save(path)
    nodes = df.sparkSession.read.parquet(f"{path}/data").select("id", "prediction", "leftChild", "rightChild").orderBy("id").toPandas()
    predictions, inner = nodes["prediction"].to_numpy(), np.flatnonzero(nodes["leftChild"] >= 0)
    children = nodes[["leftChild", "rightChild"]].to_numpy()
    level, depth = np.array([0]), 0
    cut = {d: predictions.copy() for d in depths}
    while len(level):  # from the root down, nodes below the cut take over what stands above them
        level = np.intersect1d(level, inner)
        for d in depths:
            if depth >= d:
                cut[d][children[level]] = cut[d][level, None]
        level, depth = children[level].ravel(), depth + 1
    leaves = np.setdiff1d(np.arange(len(nodes)), inner)  # numbered from left to right, as their ids are
    table = df.sparkSession.createDataFrame(pd.DataFrame(
        {"_leaf": np.arange(len(leaves), dtype=float)} | {f"depth_{d}": cut[d][leaves] for d in depths}))
    return model.copy().setLeafCol("_leaf").transform(df).join(table, "_leaf").drop("_leaf")


def tune_tree(tree: Estimator, depths: list[int], bins: list[int], outcome: Callable[[Column], Column], evaluator: Evaluator,
              train: DataFrame, train_ratio: float, seed: int, parallelism: int, keys: list[str]):
    """As ``tune`` over all depths and bins of a regression tree, with one fit for each number of bins.

    Every shallower tree is read off the deepest one. ``outcome`` turns the
    tree's number into the prediction that is scored.
    """
    settings = grid(tree, maxDepth=depths, maxBins=bins)
    fit_rows, validation = split_frames(train, keys, (train_ratio, 1 - train_ratio), seed + 1)
    fit_rows, validation = persist_for_fitting(fit_rows), persist_for_fitting(validation)

    def scores(count: int) -> dict[tuple[int, int], float]:
        deepest = tree.fit(fit_rows, {tree.maxDepth: max(depths), tree.maxBins: count})
        with persisted(predictions_by_depth(deepest, validation, depths)) as cut:
            return {(d, count): evaluator.evaluate(cut.withColumn("prediction", outcome(F.col(f"depth_{d}")))) for d in depths}

    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            found = {setting: score for part in pool.map(scores, bins) for setting, score in part.items()}
    finally:
        fit_rows.unpersist()
        validation.unpersist()
    best = settings[_best([found[params[tree.maxDepth], params[tree.maxBins]] for params in settings], evaluator)]
    return tree.fit(train, best), {p.name: v for p, v in best.items()}


def _best(scores: list[float], evaluator: Evaluator) -> int:
    target = max(scores) if evaluator.isLargerBetter() else min(scores)
    return scores.index(target)


def coefficients(spark: SparkSession, model: Model, names: list[str]) -> DataFrame:
    """``term, weight``: the intercept and one weight per named feature."""
    rows = [("intercept", float(model.intercept))]
    rows += [(n, float(w)) for n, w in zip(names, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, weight double")


def tree_rules(spark: SparkSession, model: Model) -> DataFrame:
    """``line_no, line``: the splits and leaves of a fitted tree or forest, one text line each."""
    lines = model.toDebugString.splitlines()
    return spark.createDataFrame(list(enumerate(lines, 1)), "line_no int, line string")


def leaf_count(model: Model) -> int:
    """Leaves of a fitted decision tree (nodes minus internal nodes)."""
    return (model.numNodes + 1) // 2
