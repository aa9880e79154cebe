"""Used-car listing jobs: SQL exploration, lenient price parsing, fills and profiles.

``car_listings`` holds adverts as crawled: the price is free text, categorical
columns have nulls, and about 1% of rows repeat another row exactly.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.rows import row_to_text
from quarry.functions.text import lenient_int, lenient_whole_number
from quarry.functions.udfs import flag_rows, register_sql_function
from quarry.ml.crossfit import cross_fitted
from quarry.operators.clean import apply_fills, fit_fills
from quarry.operators.profile import null_counts
from quarry.operators.relational import count_by, distinct_sorted, pivot_count, top_rows
from quarry.sources.schemas import CAR_LISTINGS
from quarry.sources.tables import read_table
from quarry.sources.text import compare_types, scan_csv_infer
from quarry.sources.views import sql_view

CATEGORICAL = ["seller", "offerType", "abtest", "vehicleType", "gearbox", "model",
               "fuelType", "brand", "notRepairedDamage"]
NUMERIC = ["powerPS", "kilometer"]
MONTHS = list(range(13))


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_listings")


def with_parsed_price(df: DataFrame, out: str = "price") -> DataFrame:
    """Replace the typed-in price text by its lenient whole-number reading (long)."""
    return df.withColumn(out, lenient_whole_number(F.col("price")))


# DuckDB form of the lenient price reading, shared by the SQL below.
PARSED_PRICE_SQL = ("CASE WHEN regexp_full_match(trim(price), '[0-9]+(\\.[0-9]+)?') "
                    "THEN TRY_CAST(regexp_extract(trim(price), '^([0-9]+)', 1) AS BIGINT) END")

CAR_SQL_SUMMARY_SQL = """
SELECT count(*) AS listings, max(price) AS max_price, avg(kilometer) AS avg_distance
FROM car_listings
"""


def car_sql_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, greatest price compared as text, and mean distance, through a SQL view."""
    return sql_view(spark, CAR_SQL_SUMMARY_SQL, car_listings=_listings(spark, data_dir))


CAR_BRAND_FILTER_SQL = "SELECT listing_id, name, brand, price FROM car_listings WHERE brand = 'bmw'"


def car_brand_filter(spark: SparkSession, data_dir: str, brand: str = "bmw") -> DataFrame:
    """Listings of one brand by exact, case-sensitive match (a pushed-down scan filter)."""
    return (_listings(spark, data_dir).where(F.col("brand") == brand)
            .select("listing_id", "name", "brand", "price"))


CAR_REGISTRATION_YEARS_SQL = """
SELECT DISTINCT yearOfRegistration FROM car_listings ORDER BY yearOfRegistration DESC
"""


def car_registration_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct registration years, newest first, outliers included."""
    return distinct_sorted(_listings(spark, data_dir), "yearOfRegistration", descending=True)


CAR_PRICE_STATS_SQL = f"""
WITH p AS (SELECT {PARSED_PRICE_SQL} AS price FROM car_listings)
SELECT max(price) AS max_price, min(price) AS min_price, CAST(sum(price) AS BIGINT) AS sum_price,
       avg(price) AS avg_price, count(price) AS priced, max(price) - min(price) AS price_range
FROM p
"""


def car_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max, min, sum, mean, count and range of the leniently parsed prices, in one aggregate."""
    price = F.col("price")
    return (with_parsed_price(_listings(spark, data_dir).select("price"))
            .agg(F.max(price).alias("max_price"), F.min(price).alias("min_price"),
                 F.sum(price).alias("sum_price"), F.avg(price).alias("avg_price"),
                 F.count(price).alias("priced"),
                 (F.max(price) - F.min(price)).alias("price_range")))


CAR_PRICE_INT_SQL = """
SELECT listing_id,
       TRY_CAST(trunc(TRY_CAST(trim(price) AS DECIMAL(38, 18))) AS INTEGER) AS price_int
FROM car_listings
"""


def car_price_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's price text cast leniently to int through a decimal.

    Fractions truncate toward zero ('4500.50' gives 4500, '-3.9' gives -3);
    text that is not a number, and numbers beyond the int range, give null.
    """
    return _listings(spark, data_dir).select("listing_id", lenient_int(F.col("price")).alias("price_int"))


CAR_GROUPED_PRICE_SQL = f"""
SELECT brand, max({PARSED_PRICE_SQL}) AS max_price, avg({PARSED_PRICE_SQL}) AS avg_price
FROM car_listings GROUP BY brand
"""


def car_grouped_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and mean parsed price per brand."""
    return (with_parsed_price(_listings(spark, data_dir).select("brand", "price"))
            .groupBy("brand")
            .agg(F.max("price").alias("max_price"), F.avg("price").alias("avg_price")))


CAR_BRAND_FUEL_COUNTS_SQL = """
SELECT brand, fuelType, count(*) AS count FROM car_listings GROUP BY brand, fuelType ORDER BY brand
"""


def car_brand_fuel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per (brand, fuel type), null fuel type as a group, ordered by brand."""
    return count_by(_listings(spark, data_dir), ["brand", "fuelType"]).orderBy("brand")


CAR_ABTEST_MONTH_PIVOT_SQL = "SELECT abtest, " + ", ".join(
    f'CAST(sum(CASE WHEN monthOfRegistration = {m} THEN 1 END) AS BIGINT) AS "{m}"' for m in MONTHS
) + " FROM car_listings GROUP BY abtest"


def car_abtest_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings by test group (rows) and registration month 0-12 (columns); empty cells null."""
    return pivot_count(_listings(spark, data_dir), "abtest", "monthOfRegistration", MONTHS)


CAR_DIESEL_FLAG_SQL = "SELECT listing_id, fuelType = 'diesel' AS is_diesel FROM car_listings"


def car_diesel_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """``is_diesel`` from a registered SQL function applied as a column (null stays null)."""
    name = register_sql_function(spark, "is_diesel", "fuel STRING", "BOOLEAN", "fuel = 'diesel'")
    return _listings(spark, data_dir).select(
        "listing_id", F.call_function(name, F.col("fuelType")).alias("is_diesel"))


def _ceil_quantile_sql(expr: str, p: float) -> str:
    return (f"(SELECT min(x) FROM (SELECT x, row_number() OVER (ORDER BY x) AS rn, count(*) OVER () AS n "
            f"FROM (SELECT {expr} AS x FROM car_listings) WHERE x IS NOT NULL) WHERE rn >= ceil({p} * n))")


CAR_FILL_VALUES_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS \"column\", CAST(max({c}) AS VARCHAR) AS fill_value FROM car_listings"
     for c in CATEGORICAL]
    + [f"SELECT '{c}', CAST({_ceil_quantile_sql(c, 0.7)} AS VARCHAR)" for c in NUMERIC]
    + [f"SELECT 'price', CAST({_ceil_quantile_sql(PARSED_PRICE_SQL, 0.7)} AS VARCHAR)"])


def car_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted fill values: greatest value of each categorical column, 0.7 quantile of numbers.

    Once the quantiles are narrowed down, all twelve values come from one aggregate over the listings.
    """
    listings = with_parsed_price(_listings(spark, data_dir))
    fills = fit_fills(listings, greatest=CATEGORICAL,
                      quantiles={c: 0.7 for c in [*NUMERIC, "price"]})
    rows = [(c, None if fills[c] is None else str(fills[c])) for c in [*CATEGORICAL, *NUMERIC, "price"]]
    return spark.createDataFrame(rows, "column string, fill_value string")


CAR_FILL_MEAN_SQL = f"""
WITH p AS (SELECT listing_id, {PARSED_PRICE_SQL} AS price FROM car_listings)
SELECT listing_id, coalesce(CAST(price AS DOUBLE), (SELECT avg(price) FROM p)) AS price FROM p
"""


def car_fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed price as a double, missing ones replaced by the mean price (not truncated)."""
    listings = with_parsed_price(_listings(spark, data_dir).select("listing_id", "price"))
    filled = apply_fills(listings, fit_fills(listings, mean=["price"]))
    return filled.select("listing_id", F.col("price").cast("double").alias("price"))


def _null_counts_sql(table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls FROM {table}"
        for c in columns)


LISTING_NULL_COUNTS_SQL = _null_counts_sql(
    "car_listings", ["listing_id", "dateCrawled", "name", "seller", "offerType", "price", "abtest",
                     "vehicleType", "yearOfRegistration", "gearbox", "powerPS", "model", "kilometer",
                     "monthOfRegistration", "fuelType", "brand", "notRepairedDamage", "dateCreated",
                     "postalCode", "lastSeen"])


def listing_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in every column, in table order, from one aggregate."""
    return null_counts(_listings(spark, data_dir))


NEWEST_LISTINGS_SQL = """
SELECT listing_id, dateCrawled, name, price FROM car_listings
ORDER BY dateCrawled DESC, listing_id ASC LIMIT 20
"""


def newest_listings(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most recently crawled listings, ties by id; a top-k, not a full sort."""
    return top_rows(_listings(spark, data_dir).select("listing_id", "dateCrawled", "name", "price"),
                    n, [F.desc("dateCrawled"), F.asc("listing_id")])


LISTING_ROW_TEXT_SQL = """
SELECT listing_id, coalesce(brand, 'null') || coalesce(model, 'null') || coalesce(fuelType, 'null') AS row_text
FROM car_listings
"""


def listing_row_text(spark: SparkSession, data_dir: str,
                     fields: tuple[str, ...] = ("brand", "model", "fuelType")) -> DataFrame:
    """Chosen fields concatenated with no separator, a null field written 'null'."""
    return _listings(spark, data_dir).select("listing_id", row_to_text(list(fields)).alias("row_text"))


SMALL_LISTING_IDS_SQL = "SELECT listing_id, name FROM car_listings WHERE listing_id < 5"


def small_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose id passes a registered SQL predicate (id below 5).

    The predicate is a SQL function, so Catalyst inlines it and can push it
    into the Parquet scan.
    """
    name = register_sql_function(spark, "is_small_id", "id BIGINT", "BOOLEAN", "id < 5")
    return (_listings(spark, data_dir).where(F.call_function(name, F.col("listing_id")))
            .select("listing_id", "name"))


def car_price_tuned(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Car price model: fills and encoders learnt on training rows, nine penalised linear settings.

    Listings are read under their declared schema, priced listings kept once
    per ``listing_id``, split 80/20 by a hash of the id; categories unseen in
    training fall into the dropped unknown slot instead of failing.
    """
    from quarry.ml.regression import tune_linear

    rows = with_parsed_price(_listings(spark, data_dir)).where(F.col("price").isNotNull()) \
        .dropDuplicates(["listing_id"])

    def prepare(train):
        fills = fit_fills(train, greatest=CATEGORICAL, quantiles={c: 0.7 for c in NUMERIC})
        return lambda df: apply_fills(df, fills)

    return tune_linear(spark, rows, ["listing_id"], "price", (0.8, 0.2),
                       dict(one_hot=CATEGORICAL, numeric=NUMERIC, handle_invalid="keep"),
                       reg=[1.0, 0.5, 0.0], mix=[1.0, 0.5, 0.0], validation_ratio=0.1, seed=seed,
                       prepare=prepare)


PLACEHOLDER_PRICE = 99_999_999

CAR_MARKET_PRICE_SQL = f"""
WITH p AS (SELECT DISTINCT listing_id, brand, model, yearOfRegistration AS y, {PARSED_PRICE_SQL} AS price FROM car_listings),
k AS (SELECT * FROM p WHERE price NOT IN (0, {PLACEHOLDER_PRICE})),
g AS (SELECT brand, model, y, count(*) AS similar, quantile_disc(price, 0.5) AS median_price FROM k GROUP BY ALL)
SELECT k.listing_id, k.price, g.similar, g.median_price, k.price / g.median_price AS ratio
FROM k JOIN g ON k.brand = g.brand AND k.model IS NOT DISTINCT FROM g.model AND k.y = g.y
"""


def car_market_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's price against the median price of the same brand, model and year."""
    listings = _listings(spark, data_dir).select("listing_id", "brand", "model", "yearOfRegistration", "price")
    priced = with_parsed_price(listings).where(~F.col("price").isin(0, PLACEHOLDER_PRICE)).distinct()
    similar = ["brand", "model", "yearOfRegistration"]
    groups = priced.groupBy(*[F.col(c).alias(f"_{c}") for c in similar]).agg(F.count(F.lit(1)).alias("similar"), F.expr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY price)").cast("long").alias("median_price"))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in similar))
    return priced.join(groups, same).select(
        "listing_id", "price", "similar", "median_price", (F.col("price") / F.col("median_price")).alias("ratio"))


LISTING_SCREEN_SQL = f"""
WITH p AS (
  SELECT listing_id, list_filter([
    CASE WHEN coalesce({PARSED_PRICE_SQL}, 0) IN (0, {PLACEHOLDER_PRICE}) THEN 'price' END,
    CASE WHEN yearOfRegistration NOT BETWEEN 1900 AND year(timezone('UTC', dateCreated)) THEN 'year' END,
    CASE WHEN powerPS = 0 THEN 'power' END], lambda x: x IS NOT NULL) AS problems
  FROM car_listings)
SELECT * FROM p WHERE len(problems) > 0
"""


def listing_problems(listing: dict) -> list[str]:
    """Names of what looks wrong in a listing: its price, its registration year, its power."""
    price = re.fullmatch(r"([0-9]+)(\.[0-9]+)?", (listing["price"] or "").strip(" "))
    found = []
    if not price or int(price[1]) in (0, PLACEHOLDER_PRICE) or int(price[1]) >= 2**63:
        found.append("price")
    if not 1900 <= listing["yearOfRegistration"] <= listing["dateCreated"].astimezone(dt.timezone.utc).year:
        found.append("year")
    if listing["powerPS"] == 0:
        found.append("power")
    return found


def listing_screen(spark: SparkSession, data_dir: str,
                   problems: Callable[[dict], list[str]] = listing_problems) -> DataFrame:
    """Listings to which a row function objects, with the problems that it names.

    ``problems`` gets a whole listing as a dictionary.
    """
    return flag_rows(_listings(spark, data_dir), problems, "listing_id", "problems")


def car_csv_types(spark: SparkSession, path: str) -> DataFrame:
    """Load car listings from CSV files by the types that their values show, and compare these with the declared ones.

    Quotes inside a field are doubled, and quoted fields may hold commas and
    line breaks; each file is therefore read by one task.
    """
    return compare_types(scan_csv_infer(spark, path, escape='"', multiLine=True), CAR_LISTINGS)


def car_price_estimates(spark: SparkSession, data_dir: str, placeholder: int = 99_999_999) -> DataFrame:
    """A fair price for every listing, from age, power, mileage and kind of car.

    The logarithm of the price is estimated, so estimates are above zero. They
    come from a model of other listings only: a listing's own price has no
    part in its estimate. Prices of 0 and the placeholder count as missing.
    """
    cars = with_parsed_price(_listings(spark, data_dir)).withColumn(
        "price", F.when(~F.col("price").isin(0, placeholder), F.col("price"))).select(
        "listing_id", "price", "yearOfRegistration", "powerPS", "kilometer", *CATEGORICAL).distinct()
    year, power, driven = F.col("yearOfRegistration") - 2000, F.col("powerPS"), F.least(F.col("kilometer"), F.lit(500_000)) / 1000
    real_year, real_power = year.between(-50, 30), power.between(20, 1000)
    inputs = cars.select(
        "listing_id", "price", *CATEGORICAL, F.round(1000 * F.log("price")).cast("long").alias("log_price"),
        F.when(real_year, year).otherwise(0).alias("year"), F.when(real_year, year * year).otherwise(0).alias("year_squared"),
        (~real_year).cast("int").alias("odd_year"), F.when(real_power, F.round(100 * F.log(power / 100))).otherwise(0).alias("power"),
        (~real_power).cast("int").alias("odd_power"), F.floor(driven).alias("driven"), F.floor(driven * driven).alias("driven_squared"))
    sizes = {"year": 10.0, "year_squared": 100.0, "odd_year": 1.0, "power": 100.0, "odd_power": 1.0, "driven": 100.0, "driven_squared": 1e4}
    estimate = F.greatest(F.round(F.exp(F.col("fitted") / 1000), 2), F.lit(0.01))
    return cross_fitted(inputs, "listing_id", "log_price", sizes, CATEGORICAL).select("listing_id", "price", estimate.alias("estimate"))
