"""Tuned penalised linear regression with a keyed hold-out and its report."""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml import metrics
from quarry.ml.features import feature_names, feature_pipeline, persist_for_fitting, persisted, split_frames
from quarry.ml.models import coefficients, grid, tune


def fit_report(spark: SparkSession, model, features_model, train: DataFrame, test: DataFrame,
               label: str, chosen: dict) -> DataFrame:
    """One row of the chosen setting, row counts and R2/RMSE on training and hold-out rows."""
    def scored(df):
        return model.transform(features_model.transform(df)).select(
            F.col(label).cast("double").alias("label"), "prediction")

    tr = metrics.regression_metrics(scored(train)).first()
    te = metrics.regression_metrics(scored(test)).first()
    row = (float(chosen["regParam"]), float(chosen["elasticNetParam"]), tr.rows, te.rows,
           tr.r2, te.r2, tr.rmse, te.rmse)
    return spark.createDataFrame([row], "reg_param double, elastic_net_param double, train_rows long, "
                                        "test_rows long, train_r2 double, test_r2 double, "
                                        "train_rmse double, test_rmse double")


def weights_report(spark: SparkSession, model, features_model, *_) -> DataFrame:
    """``term, weight`` of a fitted linear model, with a term such as ``zipcode=41001`` for every category."""
    return coefficients(spark, model, feature_names(features_model))


def tune_linear(spark: SparkSession, rows: DataFrame, key: list[str], label: str, weights,
                features: dict, reg: list[float], mix: list[float], validation_ratio: float,
                seed: int = 42, prepare=None, report=fit_report) -> DataFrame:
    """Split by key, fit features on training rows, tune a penalised linear model, report on it.

    ``report`` makes the result from the fitted model, by default its metrics.
    ``prepare(train)`` may return a function applied to both sides before the
    features (for fills learnt on training rows only). List ``reg`` and
    ``mix`` strongest penalty first: ties go to the first setting.
    """
    with persisted(rows) as rows:
        train, test = split_frames(rows, key, weights, seed)
        if prepare is not None:
            apply = prepare(train)
            train, test = apply(train), apply(test)
        features_model = feature_pipeline(**features).fit(train)
        train_x = persist_for_fitting(features_model.transform(train).select(
            *key, "features", F.col(label).cast("double").alias("label")))
        try:
            lr = LinearRegression(featuresCol="features", labelCol="label")
            best, chosen = tune(lr, grid(lr, regParam=reg, elasticNetParam=mix),
                                RegressionEvaluator(metricName="r2"), train_x,
                                train_ratio=1 - validation_ratio, seed=seed, keys=key)
            return report(spark, best, features_model, train, test, label, chosen)
        finally:
            train_x.unpersist()
