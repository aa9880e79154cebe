"""Loan application jobs: profiles, fills, flags, merges and rule-based metrics.

``loan_history`` holds past applications with their decision, ``loan_requests``
new ones without it. Rows with equal ``Loan_ID`` are copies, so "one row per
application" is a de-duplication on ``Loan_ID``.
"""

from __future__ import annotations

import uuid
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.rows import amortized_emi, flat_emi, total_income
from quarry.ml import metrics
from quarry.ml.features import keyed_split as mark_split
from quarry.operators.clean import apply_fills, fill_strings, fit_fills
from quarry.operators.profile import (approx_quantiles, category_index, describe_columns,
                                      exact_quantiles, greatest_with_count, null_counts,
                                      target_correlation, value_counts)
from quarry.operators.relational import grid_count
from quarry.session import fresh_path
from quarry.sources.keyed import create_keyed_table, merge_into
from quarry.sources.schemas import LOAN_HISTORY
from quarry.sources.tables import read_table, write_table
from quarry.sources.text import scan_csv

CATEGORICAL = ["Gender", "Married", "Dependents", "Education", "Self_Employed", "Property_Area"]
FILL_GREATEST = ["Gender", "Married", "Dependents", "Self_Employed", "Credit_History"]
FILL_MEDIAN = ["LoanAmount", "Loan_Amount_Term"]
COLUMNS = [f.name for f in LOAN_HISTORY.fields]


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_history")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_requests")


def applications(df: DataFrame) -> DataFrame:
    """One row per ``Loan_ID``; repeats of an id are copies, so equal rows collapse.

    They do so in the tasks' partial aggregates, before the shuffle.
    """
    return df.distinct()


def fit_loan_fills(df: DataFrame) -> dict:
    """Greatest value of the categorical columns and credit history; lower median of amount and term."""
    return fit_fills(df, greatest=FILL_GREATEST, quantiles={c: 0.5 for c in FILL_MEDIAN})


# ---------------------------------------------------------------- derivations

LOAN_FEATURES_SQL = """
SELECT Loan_ID, CAST(ApplicantIncome AS BIGINT) + CoapplicantIncome AS total_income,
       CAST(LoanAmount AS DOUBLE) * 0.09 * pow(1.09, Loan_Amount_Term) / pow(1.09, Loan_Amount_Term - 1) AS emi,
       CASE WHEN Loan_Amount_Term <> 0 THEN
         CAST(LoanAmount AS DOUBLE) * (0.09 / 12) * pow(1 + 0.09 / 12, Loan_Amount_Term)
         / (pow(1 + 0.09 / 12, Loan_Amount_Term) - 1) END AS emi_amortized
FROM loan_history
"""


def loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total income, the flat instalment ``emi`` and the amortized monthly instalment."""
    return history(spark, data_dir).select(
        "Loan_ID", total_income().alias("total_income"), flat_emi().alias("emi"),
        amortized_emi().alias("emi_amortized"))


def flag_columns() -> dict:
    """The eleven 0/1 applicant flags (never null)."""
    c = F.col

    def one_unless(col, value):
        return F.when(c(col) == value, 0).otherwise(1)

    def one_when(cond):
        return F.when(cond, 1).otherwise(0)

    return {
        "Gender": one_unless("Gender", "Female"),
        "Married": one_unless("Married", "No"),
        "Dependents": one_when(c("Dependents").isNotNull()),
        "Education": one_unless("Education", "Not Graduate"),
        "Self_Employed": one_unless("Self_Employed", "No"),
        "ApplicantIncome": one_when(c("ApplicantIncome") >= 43517),
        "CoapplicantIncome": one_when(c("CoapplicantIncome") >= 14400),
        "LoanAmount": one_when(c("LoanAmount") <= 150),
        "Loan_Amount_Term": one_when(c("Loan_Amount_Term") >= 150),
        "Credit_History": one_when(c("Credit_History").isNotNull()),
        "Property_Area": one_when(c("Property_Area") == "Urban"),
    }


LOAN_FLAGS_SQL = """
SELECT Loan_ID,
  CASE WHEN Gender = 'Female' THEN 0 ELSE 1 END AS Gender,
  CASE WHEN Married = 'No' THEN 0 ELSE 1 END AS Married,
  CASE WHEN Dependents IS NOT NULL THEN 1 ELSE 0 END AS Dependents,
  CASE WHEN Education = 'Not Graduate' THEN 0 ELSE 1 END AS Education,
  CASE WHEN Self_Employed = 'No' THEN 0 ELSE 1 END AS Self_Employed,
  CASE WHEN ApplicantIncome >= 43517 THEN 1 ELSE 0 END AS ApplicantIncome,
  CASE WHEN CoapplicantIncome >= 14400 THEN 1 ELSE 0 END AS CoapplicantIncome,
  CASE WHEN LoanAmount <= 150 THEN 1 ELSE 0 END AS LoanAmount,
  CASE WHEN Loan_Amount_Term >= 150 THEN 1 ELSE 0 END AS Loan_Amount_Term,
  CASE WHEN Credit_History IS NOT NULL THEN 1 ELSE 0 END AS Credit_History,
  CASE WHEN Property_Area = 'Urban' THEN 1 ELSE 0 END AS Property_Area
FROM loan_history
"""

FLAG_ORDER = ["Gender", "Married", "Dependents", "Education", "Self_Employed", "ApplicantIncome",
              "CoapplicantIncome", "LoanAmount", "Loan_Amount_Term", "Credit_History", "Property_Area"]


def with_flags(df: DataFrame) -> DataFrame:
    flags = flag_columns()
    return df.select("Loan_ID", *[flags[n].cast("int").alias(n) for n in FLAG_ORDER])


def loan_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The applicant flags of every application row (exact, case-sensitive text matches)."""
    return with_flags(history(spark, data_dir))


# ---------------------------------------------------------------- tables written

def loan_upsert(spark: SparkSession, data_dir: str, master: str | None = None, buckets: int = 16) -> DataFrame:
    """Merge new applications into the master table by ``Loan_ID``, the new side winning.

    ``master`` names a table of the catalogue; without one, a new table starts
    from the de-duplicated history. The table lies in hash ``buckets``, of which
    one should suit a task; a large history needs more of them. A merge
    rewrites the buckets that hold new or changed applications, and readers see
    the old master until all of them are written. Requests that the master
    already holds cause no write.
    """
    master = master or f"loan_master_{uuid.uuid4().hex[:12]}"
    if not spark.catalog.tableExists(master):
        create_keyed_table(applications(history(spark, data_dir)).select(*COLUMNS), master, ["Loan_ID"],
                           fresh_path(spark, "loan_master"), buckets)
    merge_into(spark, master, applications(requests(spark, data_dir)))
    return spark.table(master)


LOAN_UPSERT_SQL = """
SELECT DISTINCT * FROM (
  SELECT * FROM loan_history h WHERE NOT EXISTS (SELECT 1 FROM loan_requests r WHERE r.Loan_ID = h.Loan_ID)
  UNION ALL
  SELECT *, CAST(NULL AS VARCHAR) AS Loan_Status FROM loan_requests)
"""


def loan_history_clean(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One row per application with the standard loan fills, read under the declared schema and written."""
    apps = applications(read_table(spark, data_dir, "loan_history", schema=LOAN_HISTORY)).persist()
    try:
        cleaned = apply_fills(apps, fit_loan_fills(apps))
        path = write_table(cleaned, output or fresh_path(spark, "loan_history_clean"))
    finally:
        apps.unpersist()
    return spark.read.parquet(path)


def _lower_median_sql(col: str, table: str) -> str:
    return (f"(SELECT min(x) FROM (SELECT x, row_number() OVER (ORDER BY x) AS rn, count(*) OVER () AS n "
            f"FROM (SELECT {col} AS x FROM {table}) WHERE x IS NOT NULL) WHERE rn >= ceil(0.5 * n))")


def _filled_sql(table: str) -> str:
    fill = {c: f"coalesce({c}, (SELECT max({c}) FROM {table}))" for c in FILL_GREATEST}
    fill.update({c: f"coalesce({c}, {_lower_median_sql(c, table)})" for c in FILL_MEDIAN})
    return "SELECT " + ", ".join(f"{fill.get(c, c)} AS {c}" for c in COLUMNS) + f" FROM {table}"


LOAN_HISTORY_CLEAN_SQL = f"WITH apps AS (SELECT DISTINCT * FROM loan_history) {_filled_sql('apps')}"
LOAN_FILL_MAX_SQL = _filled_sql("loan_history")


def loan_fill_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history row with the standard loan fills learnt from all rows (one aggregate)."""
    rows = history(spark, data_dir)
    return apply_fills(rows, fit_loan_fills(rows))


MODE_COLUMNS = ["Gender", "Married", "Dependents", "Self_Employed", "Credit_History"]

LOAN_FILL_MODE_SQL = "SELECT Loan_ID, " + ", ".join(
    f"coalesce({c}, (SELECT {c} FROM loan_history WHERE {c} IS NOT NULL GROUP BY {c} "
    f"ORDER BY count(*) DESC, {c} ASC LIMIT 1)) AS {c}" for c in MODE_COLUMNS) + " FROM loan_history"


def loan_fill_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical columns filled with their most frequent value, the smallest on ties."""
    rows = history(spark, data_dir)
    return apply_fills(rows, fit_fills(rows, mode=MODE_COLUMNS)).select("Loan_ID", *MODE_COLUMNS)


LOAN_FILL_STRINGS_SQL = "SELECT " + ", ".join(
    f"coalesce({c}, 'Unknown') AS {c}" if c not in
    ("ApplicantIncome", "CoapplicantIncome", "LoanAmount", "Loan_Amount_Term", "Credit_History")
    else c for c in COLUMNS[:-1]) + " FROM loan_requests"


def loan_fill_strings(spark: SparkSession, data_dir: str, value: str = "Unknown") -> DataFrame:
    """New applications with every null text value replaced by ``value``."""
    return fill_strings(requests(spark, data_dir), value)


LOANS_MISSING_CREDIT_SQL = """
SELECT Loan_ID, ApplicantIncome, LoanAmount, Loan_Status FROM loan_history WHERE Credit_History IS NULL
"""


def loans_missing_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications without a credit history (an IS NULL filter pushed to the scan)."""
    return (history(spark, data_dir).where(F.col("Credit_History").isNull())
            .select("Loan_ID", "ApplicantIncome", "LoanAmount", "Loan_Status"))


# ---------------------------------------------------------------- profiles

LOAN_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM loan_history"
    for c in COLUMNS)


def loan_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in each of the history's columns, in one pass."""
    return null_counts(history(spark, data_dir))


_INT_COLUMNS = ["ApplicantIncome", "CoapplicantIncome", "LoanAmount", "Loan_Amount_Term", "Credit_History"]

LOAN_DESCRIBE_SQL = " UNION ALL ".join(
    (f"SELECT '{c}' AS \"column\", 'int' AS dtype, count({c}) AS count, avg({c}) AS mean, "
     f"stddev_samp({c}) AS stddev, CAST(min({c}) AS VARCHAR) AS min, CAST(max({c}) AS VARCHAR) AS max "
     f"FROM loan_history") if c in _INT_COLUMNS else
    (f"SELECT '{c}' AS \"column\", 'string' AS dtype, count({c}) AS count, CAST(NULL AS DOUBLE) AS mean, "
     f"CAST(NULL AS DOUBLE) AS stddev, min({c}) AS min, max({c}) AS max FROM loan_history") for c in COLUMNS)


def loan_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, count, mean, sample deviation, min and max of every column, in one pass."""
    return describe_columns(history(spark, data_dir))


VALUE_COUNT_COLUMNS = ["Gender", "Married", "Dependents", "Education", "Self_Employed",
                       "Credit_History", "Property_Area", "Loan_Status"]

LOAN_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value, count(*) AS count FROM loan_history GROUP BY {c}"
    for c in VALUE_COUNT_COLUMNS)


def loan_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every value, null included, of each categorical column."""
    return value_counts(history(spark, data_dir), VALUE_COUNT_COLUMNS)


INDEX_COLUMNS = ["Gender", "Married", "Dependents", "Education", "Self_Employed", "Property_Area", "Loan_Status"]

LOAN_CATEGORY_INDEX_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS value, "
    f"CAST(row_number() OVER (ORDER BY count(*) DESC, {c} ASC) - 1 AS INTEGER) AS \"index\", count(*) AS count "
    f"FROM loan_history WHERE {c} IS NOT NULL GROUP BY {c}" for c in INDEX_COLUMNS)


def loan_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of each category by falling frequency, ties by text order."""
    return category_index(history(spark, data_dir), INDEX_COLUMNS)


TOP_COLUMNS = ["Gender", "Married", "Dependents", "Education", "Self_Employed", "Credit_History", "Property_Area"]

LOAN_TOP_CATEGORY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST(max({c}) AS VARCHAR) AS value, "
    f"count(*) FILTER (WHERE {c} = (SELECT max({c}) FROM loan_history)) AS count FROM loan_history"
    for c in TOP_COLUMNS)


def loan_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest value of each categorical column and the number of rows holding it."""
    return greatest_with_count(history(spark, data_dir), TOP_COLUMNS)


CORRELATION_FEATURES = ["ApplicantIncome", "CoapplicantIncome", "Loan_Amount_Term", "Credit_History"]

LOAN_AMOUNT_CORRELATION_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, abs(CASE WHEN regr_sxx(LoanAmount, {c}) > 0 AND regr_syy(LoanAmount, {c}) > 0 "
    f"THEN regr_sxy(LoanAmount, {c}) / sqrt(regr_sxx(LoanAmount, {c}) * regr_syy(LoanAmount, {c})) END) AS abs_r "
    f"FROM loan_history" for c in CORRELATION_FEATURES)


def loan_amount_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute Pearson correlation of each numeric column with the loan amount (pairwise rows)."""
    return target_correlation(history(spark, data_dir), "LoanAmount", CORRELATION_FEATURES)


LOAN_QUANTILES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({p} AS DOUBLE) AS p, CAST((SELECT min(x) FROM (SELECT x, row_number() OVER (ORDER BY x) AS rn, "
    f"count(*) OVER () AS n FROM (SELECT {c} AS x FROM loan_history) WHERE x IS NOT NULL) WHERE rn >= ceil({p} * n)) "
    f"AS INTEGER) AS value" for c in FILL_MEDIAN for p in (0.5, 0.7))


def loan_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 0.5 and 0.7 quantiles (values present in the data) of amount and term."""
    return exact_quantiles(history(spark, data_dir), FILL_MEDIAN, [0.5, 0.7])


APPROX_SHARES = [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def loan_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Applicant income quantiles from a mergeable sketch: rank error at most n / ``accuracy``."""
    return approx_quantiles(history(spark, data_dir), "ApplicantIncome", APPROX_SHARES, accuracy)


LOAN_AREA_TERM_GRID_SQL = """
WITH a AS (SELECT DISTINCT Property_Area FROM loan_history WHERE Property_Area IS NOT NULL),
     t AS (SELECT DISTINCT Loan_Amount_Term FROM loan_history WHERE Loan_Amount_Term IS NOT NULL),
     c AS (SELECT Property_Area, Loan_Amount_Term, count(*) AS n FROM loan_history GROUP BY 1, 2)
SELECT a.Property_Area, t.Loan_Amount_Term, coalesce(c.n, 0) AS count
FROM a CROSS JOIN t LEFT JOIN c ON c.Property_Area = a.Property_Area AND c.Loan_Amount_Term = t.Loan_Amount_Term
"""


def loan_area_term_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications per (property area, term) for every pair of seen values, zeros included."""
    return grid_count(history(spark, data_dir), "Property_Area", "Loan_Amount_Term")


LOAN_ONE_HOT_SQL = """
WITH idx AS (
  SELECT Property_Area AS v,
         CAST(row_number() OVER (ORDER BY count(*) DESC, Property_Area ASC) - 1 AS INTEGER) AS i
  FROM loan_history WHERE Property_Area IS NOT NULL GROUP BY Property_Area),
k AS (SELECT count(*) AS k FROM idx)
SELECT h.Loan_ID, idx.i AS area_index,
       list_transform(range(k.k - 1), lambda j: CASE WHEN j = idx.i THEN 1.0 ELSE 0.0 END::DOUBLE) AS area_vector
FROM loan_history h JOIN idx ON h.Property_Area = idx.v, k
"""


def loan_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property area index (by falling frequency) and its indicator vector, last slot dropped."""
    from pyspark.ml.feature import OneHotEncoder
    from pyspark.ml.functions import vector_to_array

    rows = history(spark, data_dir)
    indexed = StringIndexer(inputCol="Property_Area", outputCol="_idx",
                            stringOrderType="frequencyDesc").fit(rows).transform(rows)
    encoded = OneHotEncoder(inputCol="_idx", outputCol="_vec", dropLast=True).fit(indexed).transform(indexed)
    return encoded.select("Loan_ID", F.col("_idx").cast("int").alias("area_index"),
                          vector_to_array("_vec").alias("area_vector"))


KEYED_SPLIT_SEED = 42


def keyed_split(spark: SparkSession, data_dir: str, seed: int = KEYED_SPLIT_SEED,
                weights: tuple[float, float] = (0.8, 0.2)) -> DataFrame:
    """``Loan_ID, split``: train or test from a hash of the id and the seed."""
    ids = history(spark, data_dir).select("Loan_ID").distinct()
    return mark_split(ids, ["Loan_ID"], weights, seed)


# ---------------------------------------------------------------- fixed-rule metrics

def rule_scored(rows: DataFrame) -> DataFrame:
    """``label, score, prediction`` of the fixed approval rule, one row per labelled application.

    The score is exact decimal arithmetic, so equal scores tie exactly.
    """
    credit = F.col("Credit_History")
    base = (F.when(credit == 1, F.lit(Decimal("0.7"))).when(credit == 0, F.lit(Decimal("0.1")))
            .otherwise(F.lit(Decimal("0.5"))))
    bonus = F.when(F.col("Property_Area") == "Semiurban", F.lit(Decimal("0.2"))).otherwise(F.lit(Decimal("0.0")))
    score = (base + bonus).cast("decimal(3,1)")
    return (applications(rows.where(F.col("Loan_Status").isNotNull()))
            .select(F.when(F.col("Loan_Status") == "Y", 1).otherwise(0).alias("label"), score.alias("score"))
            .withColumn("prediction", F.when(F.col("score") >= Decimal("0.5"), 1).otherwise(0)))


RULE_SCORED_SQL = """
WITH s AS (SELECT DISTINCT Loan_ID, Loan_Status, Credit_History, Property_Area FROM loan_history
           WHERE Loan_Status IS NOT NULL),
r AS (SELECT CASE WHEN Loan_Status = 'Y' THEN 1 ELSE 0 END AS label,
             (CASE WHEN Credit_History = 1 THEN 0.7 WHEN Credit_History = 0 THEN 0.1 ELSE 0.5 END
              + CASE WHEN Property_Area = 'Semiurban' THEN 0.2 ELSE 0.0 END) AS score FROM s),
p AS (SELECT label, score, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS prediction FROM r)
"""

RULE_CONFUSION_MATRIX_SQL = RULE_SCORED_SQL + "SELECT label, prediction, count(*) AS count FROM p GROUP BY 1, 2"


def _rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_scored(history(spark, data_dir))


def rule_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (label, prediction) of the fixed approval rule."""
    return metrics.confusion_matrix(_rule(spark, data_dir))


RULE_RATES_BY_LABEL_SQL = RULE_SCORED_SQL + " UNION ALL ".join(
    f"SELECT {c} AS class, "
    f"CASE WHEN count(*) FILTER (WHERE label = {c}) > 0 THEN (count(*) FILTER (WHERE label = {c} AND prediction = {c}))"
    f" / (count(*) FILTER (WHERE label = {c})) END AS tpr, "
    f"CASE WHEN count(*) FILTER (WHERE label <> {c}) > 0 THEN (count(*) FILTER (WHERE label <> {c} AND prediction = {c}))"
    f" / (count(*) FILTER (WHERE label <> {c})) END AS fpr FROM p" for c in (0, 1))


def rule_rates_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """True- and false-positive rate of each class under the fixed rule."""
    return metrics.rates_by_label(_rule(spark, data_dir))


RULE_ACCURACY_RECALL_SQL = RULE_SCORED_SQL + """
SELECT avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy,
       (count(*) FILTER (WHERE label = 1 AND prediction = 1))::DOUBLE / (count(*) FILTER (WHERE label = 1)) AS positive_likelihood,
       CASE WHEN count(*) FILTER (WHERE prediction = 1) > 0 THEN
         (count(*) FILTER (WHERE label = 1 AND prediction = 1))::DOUBLE / (count(*) FILTER (WHERE prediction = 1)) END AS precision
FROM p
"""


def rule_accuracy_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, positive likelihood (recall) and precision of the fixed rule."""
    return metrics.binary_summary(_rule(spark, data_dir)).select("accuracy", "positive_likelihood", "precision")


RULE_AUC_SQL = RULE_SCORED_SQL + """
SELECT CASE WHEN sum(label) > 0 AND sum(1 - label) > 0 THEN
  (SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END)
   FROM p a JOIN p b ON a.label = 1 AND b.label = 0)::DOUBLE / (sum(label) * sum(1 - label)) END AS auc
FROM p
"""


def rule_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve of the fixed approval score."""
    return metrics.area_under_roc(_rule(spark, data_dir))


RULE_WEIGHTED_F1_SQL = RULE_SCORED_SQL + """
, c AS (SELECT cls,
          count(*) FILTER (WHERE label = cls) AS support,
          count(*) FILTER (WHERE label = cls AND prediction = cls) AS tp,
          count(*) FILTER (WHERE prediction = cls) AS predicted
        FROM p, (SELECT DISTINCT label AS cls FROM p) GROUP BY cls),
f AS (SELECT support, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS pr, tp / support AS rc FROM c)
SELECT (sum(support * CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END) / sum(support))::DOUBLE AS weighted_f1
FROM f
"""


def rule_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted F1 of the fixed rule."""
    return metrics.weighted_f1(_rule(spark, data_dir))


AMOUNT_RULE_REGRESSION_METRICS_SQL = """
WITH s AS (SELECT DISTINCT Loan_ID, LoanAmount AS y,
                  CAST(CAST(ApplicantIncome AS BIGINT) + CoapplicantIncome AS DOUBLE) / 40 AS p
           FROM loan_history WHERE LoanAmount IS NOT NULL)
SELECT count(*) AS rows,
       CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2,
       sqrt(sum((y - p) * (y - p)) / count(*)) AS rmse
FROM s
"""


def amount_rule_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """R2 and RMSE of the fixed amount formula (total income / 40) over distinct applications."""
    rows = applications(history(spark, data_dir).where(F.col("LoanAmount").isNotNull()))
    pred = rows.select(F.col("LoanAmount").alias("label"),
                       (total_income().cast("double") / 40.0).alias("prediction"))
    return metrics.regression_metrics(pred)


# ---------------------------------------------------------------- grouping quality

INCOME_FEATURES = ["ApplicantIncome", "CoapplicantIncome"]


def _area_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return applications(history(spark, data_dir)).select(
        "Property_Area", *[F.col(c).cast("double").alias(c) for c in INCOME_FEATURES])


def area_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of applicants grouped by property area, squared distance on incomes."""
    points = _area_points(spark, data_dir)
    indexed = StringIndexer(inputCol="Property_Area", outputCol="cluster").fit(points).transform(points)
    vectors = VectorAssembler(inputCols=INCOME_FEATURES, outputCol="features").transform(indexed)
    value = metrics.silhouette(vectors, "features", "cluster")
    return spark.createDataFrame([(float(value),)], "silhouette double")


AREA_SILHOUETTE_SQL = """
WITH p AS (SELECT DISTINCT Loan_ID, CAST(ApplicantIncome AS DOUBLE) AS x, CAST(CoapplicantIncome AS DOUBLE) AS y,
                  Property_Area AS c FROM loan_history),
d AS (SELECT a.Loan_ID AS id, a.c AS ca, b.c AS cb, avg((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS m
      FROM p a JOIN p b ON a.Loan_ID <> b.Loan_ID GROUP BY 1, 2, 3),
s AS (SELECT id, max(m) FILTER (WHERE ca = cb) AS a, min(m) FILTER (WHERE ca <> cb) AS b FROM d GROUP BY id)
SELECT avg(CASE WHEN a IS NULL OR greatest(a, b) = 0 THEN 0 ELSE (b - a) / greatest(a, b) END) AS silhouette
FROM (SELECT p.Loan_ID AS id, s.a, s.b FROM p LEFT JOIN s ON s.id = p.Loan_ID)
"""


def area_cluster_sse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and within-group squared distance to the mean, per property area."""
    return metrics.cluster_sse(_area_points(spark, data_dir), INCOME_FEATURES, "Property_Area")


AREA_CLUSTER_SSE_SQL = """
WITH p AS (SELECT DISTINCT Loan_ID, CAST(ApplicantIncome AS DOUBLE) AS x, CAST(CoapplicantIncome AS DOUBLE) AS y,
                  Property_Area AS c FROM loan_history),
m AS (SELECT c, count(*) AS n, avg(x) AS mx, avg(y) AS my FROM p GROUP BY c)
SELECT p.c AS Property_Area, m.n AS points, sum((x - mx) * (x - mx) + (y - my) * (y - my)) AS sse
FROM p JOIN m ON p.c = m.c GROUP BY p.c, m.n
"""


# ---------------------------------------------------------------- matching and loading

PROFILE = ["Gender", "Married", "Dependents", "Education", "Self_Employed", "Property_Area"]

_SAME_PROFILE_SQL = " AND ".join(f"r.{c} IS NOT DISTINCT FROM p.{c}" for c in PROFILE)

REQUEST_HISTORY_MATCH_SQL = f"""
WITH r AS (SELECT DISTINCT Loan_ID, {', '.join(PROFILE)} FROM loan_requests),
     p AS (SELECT {', '.join(PROFILE)}, count(*) AS n, count(*) FILTER (WHERE Loan_Status = 'Y') AS y
           FROM (SELECT DISTINCT * FROM loan_history) GROUP BY ALL)
SELECT r.*, coalesce(p.n, 0) AS past_applications, coalesce(p.y, 0) AS past_approved
FROM r LEFT JOIN p ON {_SAME_PROFILE_SQL}
UNION ALL
SELECT NULL, p.* FROM p WHERE NOT EXISTS (SELECT 1 FROM r WHERE {_SAME_PROFILE_SQL})
"""


def request_history_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """New applications with the number and approvals of past ones of the same applicant profile.

    Requests without a match have zeros; past profiles that no request has
    follow with a null ``Loan_ID``. The history is reduced to one row per
    profile before the join, so common profiles do not multiply.
    """
    asked = applications(requests(spark, data_dir).select("Loan_ID", *PROFILE))
    past = applications(history(spark, data_dir).select("Loan_ID", "Loan_Status", *PROFILE)).groupBy(*PROFILE).agg(
        F.count(F.lit(1)).alias("past_applications"), F.count_if(F.col("Loan_Status") == "Y").alias("past_approved"))
    counts = ["past_applications", "past_approved"]

    def same(left: DataFrame, right: DataFrame):
        return reduce(and_, (left[c].eqNullSafe(right[c]) for c in PROFILE))

    matched = asked.join(past, same(asked, past), "left").select(
        "Loan_ID", *[asked[c] for c in PROFILE], *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
    profiles = asked.select(*PROFILE).distinct()
    alone = past.join(profiles, same(past, profiles), "left_anti")
    return matched.unionByName(alone.select(F.lit(None).cast("string").alias("Loan_ID"), *PROFILE, *counts))


def loan_csv_load(spark: SparkSession, path: str) -> DataFrame:
    """Loan applications from CSV files with a header line each, under the declared schema.

    An empty field is null and a quoted empty one empty text; quotes inside a
    field are doubled, and quoted fields may hold commas and line breaks. For
    these, each file is read by one task: give large inputs as many files.
    """
    # A null text that cannot occur keeps quoted empty fields apart from empty ones.
    return scan_csv(spark, path, schema=LOAN_HISTORY, escape='"', multiLine=True, nullValue="\0null\0", emptyValue="")


LOAN_REPAYMENT_PLAN_SQL = """
WITH l AS (SELECT DISTINCT Loan_ID, LoanAmount::DOUBLE AS amount, Loan_Amount_Term AS term FROM loan_history
           WHERE Loan_Status = 'Y' AND LoanAmount IS NOT NULL AND Loan_Amount_Term >= 1),
m AS (SELECT *, unnest(range(1, term + 1)) AS month, amount * 0.0075 * pow(1.0075, term) / (pow(1.0075, term) - 1) AS emi FROM l),
b AS (SELECT *, amount * pow(1.0075, month - 1) - emi * (pow(1.0075, month - 1) - 1) / 0.0075 AS balance FROM m)
SELECT CAST(month AS INTEGER) AS month, count(*) AS loans, sum(balance) AS balance, sum(emi) AS instalments,
       sum(balance * 0.0075) AS interest, sum(emi - balance * 0.0075) AS principal
FROM b GROUP BY month
"""


def loan_repayment_plan(spark: SparkSession, data_dir: str, rate: float = 0.09) -> DataFrame:
    """Open balance, instalments, interest and principal of all approved loans, month by month.

    All loans start together. Loans of one term pay in step, so amounts are
    added up per term before the months are laid out.
    """
    paying = applications(history(spark, data_dir).where("Loan_Status = 'Y' AND LoanAmount IS NOT NULL AND Loan_Amount_Term >= 1"))
    terms = paying.groupBy("Loan_Amount_Term").agg(F.count(F.lit(1)).alias("loans"), F.sum("LoanAmount").cast("double").alias("amount"))
    monthly, term, month = rate / 12, F.col("Loan_Amount_Term"), F.col("month")
    months = terms.withColumn("month", F.explode(F.sequence(F.lit(1), term)))
    # What is owed shrinks to the share of the growth that is still to come.
    grown = lambda count: F.expm1(count * F.log1p(F.lit(monthly)))
    balance = F.col("amount") * (grown(term) - grown(month - 1)) / grown(term)
    instalment = F.col("amount") * monthly * (grown(term) + 1) / grown(term)
    parts = {"balance": balance, "instalments": instalment, "interest": balance * monthly, "principal": instalment - balance * monthly}
    return months.groupBy("month").agg(F.sum("loans").alias("loans"), *[F.sum(value).alias(name) for name, value in parts.items()])
