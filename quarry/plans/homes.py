"""Home sale jobs: correlations, linear price models, a random column and a shared view.

``homes`` has no nulls; a home sold again appears again with another date and price.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.ml.models import coefficients
from quarry.ml.regression import fit_report, tune_linear, weights_report
from quarry.operators.profile import correlation_matrix
from quarry.sources.tables import read_table
from quarry.sources.views import global_view

NUMERIC = ["price", "bedrooms", "bathrooms", "sqft_living", "sqft_above", "sqft_basement", "floors"]
BASIC_FEATURES = ["bedrooms", "bathrooms", "sqft_living", "floors", "sqft_basement"]
TUNED_NUMERIC = ["bathrooms", "bedrooms", "sqft_living", "sqft_above", "floors"]
TUNED_CATEGORICAL = ["condition", "grade", "zipcode", "waterfront"]
SALE_KEY = ["id", "date"]
SEED = 42


def _homes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "homes")


def _pearson_sql(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN var_pop({a}) > 0 THEN 1.0 END"
    return (f"CASE WHEN regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 "
            f"THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END")


HOUSE_CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST({_pearson_sql(a, b)} AS DOUBLE) AS r FROM homes"
    for a in NUMERIC for b in NUMERIC)


def house_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed Pearson correlation of every ordered pair of the numeric home columns (one pass)."""
    return correlation_matrix(_homes(spark, data_dir), NUMERIC)


def house_price_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares of price on five home features over all sales: ``term, weight``.

    Solved through the normal equations, which MLlib aggregates across tasks
    as one small Gram matrix, so the fit is one pass over the data.
    """
    homes = _homes(spark, data_dir)
    data = VectorAssembler(inputCols=BASIC_FEATURES, outputCol="features").transform(homes)
    model = LinearRegression(featuresCol="features", labelCol="price", solver="normal",
                             regParam=0.0, fitIntercept=True, standardization=False).fit(data)
    return coefficients(spark, model, BASIC_FEATURES)


def house_price_tuned(spark: SparkSession, data_dir: str, seed: int = SEED, report=fit_report) -> DataFrame:
    """Penalised linear price model: 80/20 keyed split, encoders fitted on training rows,
    nine settings scored by R2 on 20% of the training rows, the best refitted."""
    return tune_linear(
        spark, _homes(spark, data_dir), SALE_KEY, "price", (0.8, 0.2),
        dict(one_hot=TUNED_CATEGORICAL, numeric=TUNED_NUMERIC, handle_invalid="keep"),
        reg=[0.5, 0.1, 0.01], mix=[1.0, 0.5, 0.0], validation_ratio=0.2, seed=seed, report=report)


def house_price_weights(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Weights of the tuned price model: the intercept, the numeric columns and every category seen in training."""
    return house_price_tuned(spark, data_dir, seed, report=weights_report)


def random_column(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Every sale with a uniform random ``r`` in [0, 1), drawn by a function that SQL can call.

    The number is a hash of the seed and of the row's place in its file, so it
    does not depend on how files are split into tasks.
    """
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION row_random(seed BIGINT, file STRING, place BIGINT) RETURNS DOUBLE
        RETURN pmod(xxhash64(seed, file, place), 9007199254740992) / 9007199254740992D""")
    _homes(spark, data_dir).select("id", "date", "_metadata.file_name", "_metadata.row_index").createOrReplaceTempView("home_sales")
    return spark.sql(f"SELECT id, date, row_random({int(seed)}, file_name, row_index) AS r FROM home_sales")


SHARED_VIEW_QUERY_SQL = "SELECT zipcode, count(*) AS count FROM homes GROUP BY zipcode"


def shared_view_query(spark: SparkSession, data_dir: str, view: str = "home_sales") -> DataFrame:
    """Publish the sales to every session, then count sales per zip code from a new session."""
    name = global_view(_homes(spark, data_dir), view)
    other = spark.newSession()
    return other.sql(f"SELECT zipcode, count(*) AS count FROM {name} GROUP BY zipcode")


HOME_RESALES_SQL = """
WITH s AS (SELECT DISTINCT id, CAST(try_strptime(left(date, 8), '%Y%m%d') AS DATE) AS sold_on, price FROM homes
           WHERE regexp_full_match(left(date, 8), '[0-9]{8}') AND try_strptime(left(date, 8), '%Y%m%d') IS NOT NULL),
p AS (SELECT *, lag(sold_on) OVER w AS previous_sold_on, lag(price) OVER w AS previous_price
      FROM s WINDOW w AS (PARTITION BY id ORDER BY sold_on, price))
SELECT *, CAST(sold_on - previous_sold_on AS INTEGER) AS days,
       CASE WHEN previous_price <> 0 THEN price / previous_price - 1 END AS change
FROM p WHERE previous_sold_on IS NOT NULL
"""


def home_resales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repeated sale of a home beside the sale before it: days between them and change of price.

    Rows that tell of the same sale count once. Sales of one day go by price.
    """
    day = F.left("date", F.lit(8))
    sold_on = F.when(day.rlike(r"^[0-9]{8}\z"), F.try_to_timestamp(day, F.lit("yyyyMMdd"))).cast("date")
    sales = _homes(spark, data_dir).select("id", sold_on.alias("sold_on"), "price").where("sold_on IS NOT NULL").distinct()
    order = Window.partitionBy("id").orderBy("sold_on", "price")
    before = {f"previous_{c}": F.lag(c).over(order) for c in ("sold_on", "price")}
    return sales.withColumns(before).where("previous_sold_on IS NOT NULL").select(
        "*", F.datediff("sold_on", "previous_sold_on").alias("days"),
        (F.try_divide("price", "previous_price") - 1).alias("change"))
