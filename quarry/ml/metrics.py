"""Model evaluation as DataFrames over a predictions table.

Each metric is one or two small aggregates over the scored rows, so fixed
predictions can be checked with plain SQL and metrics never collect rows.
"""

from __future__ import annotations

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.relational import count_rows


def _n(cond: Column) -> Column:
    return F.count_if(cond)


def regression_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``rows, r2, rmse`` in one aggregate; r2 is null when the label is constant."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    sse = F.sum((y - p) * (y - p))
    sst = F.var_pop(y) * F.count(y)
    return pred.agg(count_rows("rows"),
                    (F.lit(1.0) - F.try_divide(sse, sst)).alias("r2"),
                    F.sqrt(sse / F.count(y)).alias("rmse"))


def confusion_matrix(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``label, prediction, count`` for the cells that occur."""
    return pred.groupBy(label, prediction).agg(count_rows("count"))


def rates_by_label(pred: DataFrame, classes=(0, 1), label: str = "label",
                   prediction: str = "prediction") -> DataFrame:
    """``class, tpr, fpr`` per class; a rate is null when its denominator is 0."""
    y, p = F.col(label), F.col(prediction)
    structs = [F.struct(F.lit(c).alias("class"),
                        F.try_divide(_n((y == c) & (p == c)), _n(y == c)).cast("double").alias("tpr"),
                        F.try_divide(_n((y != c) & (p == c)), _n(y != c)).cast("double").alias("fpr"))
               for c in classes]
    return pred.agg(F.array(*structs).alias("_r")).select(F.inline("_r"))


def binary_summary(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``rows, accuracy, positive_likelihood, precision, recall`` for 0/1 labels, in one aggregate.

    ``positive_likelihood`` is TPR[1] / (TPR[1] + FPR[0]); for two classes
    FPR[0] = 1 - TPR[1], so it equals recall.
    """
    y, p = F.col(label), F.col(prediction)
    tpr1 = F.try_divide(_n((y == 1) & (p == 1)), _n(y == 1))
    fpr0 = F.try_divide(_n((y != 0) & (p == 0)), _n(y != 0))
    return pred.agg(
        F.count(F.lit(1)).alias("rows"),
        F.try_divide(_n(y == p), F.count(F.lit(1))).cast("double").alias("accuracy"),
        F.try_divide(tpr1, tpr1 + fpr0).cast("double").alias("positive_likelihood"),
        F.try_divide(_n((y == 1) & (p == 1)), _n(p == 1)).cast("double").alias("precision"),
        tpr1.cast("double").alias("recall"))


def weighted_f1(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Support-weighted F1 over the classes present as labels.

    Precision of a class never predicted is 0, and F1 is 0 when precision and
    recall are both 0. Works from the confusion cells, so its size is the
    number of classes squared.
    """
    cells = confusion_matrix(pred, label, prediction)
    by_label = cells.groupBy(F.col(label).alias("c")).agg(
        F.sum("count").alias("support"),
        F.sum(F.when(F.col(label) == F.col(prediction), F.col("count")).otherwise(0)).alias("tp"))
    by_pred = cells.groupBy(F.col(prediction).alias("c")).agg(F.sum("count").alias("predicted"))
    per_class = by_label.join(by_pred, "c", "left")
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0))
    recall = F.col("tp") / F.col("support")
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    return per_class.agg((F.sum(F.col("support") * f1) / F.sum("support")).cast("double").alias("weighted_f1"))


def area_under_roc(pred: DataFrame, label: str = "label", score: str = "score",
                   buckets: int = 1000) -> DataFrame:
    """Exact area under the ROC curve: the share of (positive, negative) pairs ranked right.

    Ties count one half; null when either class is absent. Rows are first
    reduced to one row per distinct score (a partial aggregate on every
    task). The prefix sums of negatives below each score are then computed
    in two levels so no task holds all distinct scores: score ranges from an
    approximate-quantile sketch (at most ``buckets`` boundaries, a literal),
    running sums within each range as a partitioned window, and each range's
    offset from a table with one row per range.
    """
    return auc_of_counts(pred.groupBy(score).agg(_n(F.col(label) == 1).alias("pos"),
                                                 _n(F.col(label) == 0).alias("neg")), score, buckets)


def auc_of_counts(per_score: DataFrame, score: str = "score", buckets: int = 1000) -> DataFrame:
    """Area under the ROC curve from the numbers of positives (``pos``) and negatives (``neg``) per score."""
    shares = [i / buckets for i in range(1, buckets)]
    bounds = per_score.agg(F.percentile_approx(F.col(score).cast("double"), shares, 10 * buckets)).first()[0]
    edges = sorted(set(bounds or []))
    edge_col = F.array(*[F.lit(float(e)) for e in edges]) if edges else F.array().cast("array<double>")
    ranged = per_score.withColumn(
        "_range", F.size(F.filter(edge_col, lambda e: e < F.col(score).cast("double"))))
    within = Window.partitionBy("_range").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_below_in_range", F.coalesce(F.sum("neg").over(within), F.lit(0)))
    range_totals = ranged.groupBy("_range").agg(F.sum("neg").alias("_range_neg"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = range_totals.select("_range", F.coalesce(F.sum("_range_neg").over(earlier), F.lit(0))
                                  .alias("_offset"))
    scored = ranged.join(F.broadcast(offsets), "_range")
    below = F.col("_offset") + F.col("_below_in_range")
    wins = F.sum(F.col("pos") * (below + F.col("neg") * 0.5))
    return scored.agg(F.try_divide(wins, F.sum("pos").cast("double") * F.sum("neg")).cast("double").alias("auc"))


def silhouette(pred: DataFrame, features: str = "features", prediction: str = "prediction") -> float:
    """Mean silhouette by squared Euclidean distance (MLlib's closed form).

    Each cluster is summarised by its size, vector sum and sum of squared
    norms; the summaries (one per cluster) are broadcast and every point's
    mean distance to each cluster is computed from them, so no pairs of
    points are formed. A point alone in its cluster scores 0.
    """
    evaluator = ClusteringEvaluator(featuresCol=features, predictionCol=prediction,
                                    metricName="silhouette", distanceMeasure="squaredEuclidean")
    return evaluator.evaluate(pred)


def cluster_sse(points: DataFrame, features: list[str], cluster: str) -> DataFrame:
    """``cluster, points, sse``: squared distances from each point to its cluster mean, in one aggregate.

    They are the number of points times the sum of the features' variances.
    """
    spread = sum(F.var_pop(c) for c in features)
    return points.groupBy(cluster).agg(count_rows("points"), (F.count(F.lit(1)) * spread).alias("sse"))
