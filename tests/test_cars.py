import pytest
from pyspark.sql import functions as F

from quarry.functions.text import lenient_whole_number
from quarry.plans import cars
from tests.sql_compare import assert_matches_sql

SQL_JOBS = [
    (cars.car_market_price, cars.CAR_MARKET_PRICE_SQL),
    (cars.listing_screen, cars.LISTING_SCREEN_SQL),
    (cars.car_price_int, cars.CAR_PRICE_INT_SQL),
    (cars.car_sql_summary, cars.CAR_SQL_SUMMARY_SQL),
    (cars.car_brand_filter, cars.CAR_BRAND_FILTER_SQL),
    (cars.car_registration_years, cars.CAR_REGISTRATION_YEARS_SQL),
    (cars.car_price_stats, cars.CAR_PRICE_STATS_SQL),
    (cars.car_grouped_price, cars.CAR_GROUPED_PRICE_SQL),
    (cars.car_brand_fuel_counts, cars.CAR_BRAND_FUEL_COUNTS_SQL),
    (cars.car_abtest_month_pivot, cars.CAR_ABTEST_MONTH_PIVOT_SQL),
    (cars.car_diesel_flag, cars.CAR_DIESEL_FLAG_SQL),
    (cars.car_fill_values, cars.CAR_FILL_VALUES_SQL),
    (cars.car_fill_mean, cars.CAR_FILL_MEAN_SQL),
    (cars.listing_null_counts, cars.LISTING_NULL_COUNTS_SQL),
    (cars.newest_listings, cars.NEWEST_LISTINGS_SQL),
    (cars.listing_row_text, cars.LISTING_ROW_TEXT_SQL),
    (cars.small_listing_ids, cars.SMALL_LISTING_IDS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_car_jobs_match_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_lenient_price_reading(spark):
    # Typed-in prices as they appear in adverts, including malformed ones.
    texts = ["4500", " 4500.50", "4.500,00", "n/a", "", None, "0", "99999999", "12.", ".5", "VB",
             "123456789012345678901234"]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r[0] for r in df.select(lenient_whole_number(F.col("p"))).collect()]
    assert got == [4500, 4500, None, None, None, None, 0, 99999999, None, None, None, None]


def test_newest_listings_order(spark, sf001):
    rows = cars.newest_listings(spark, sf001, n=5).collect()
    keys = [(r.dateCrawled, -r.listing_id) for r in rows]
    assert keys == sorted(keys, reverse=True) and len(rows) == 5


def test_brand_fuel_counts_sorted_by_brand(spark, sf001):
    brands = [r.brand for r in cars.car_brand_fuel_counts(spark, sf001).collect()]
    assert brands == sorted(brands)


def test_small_id_predicate_reaches_scan(spark, sf001):
    plan = cars.small_listing_ids(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(listing_id), LessThan(listing_id,5)]" in plan


def test_screen_takes_any_row_function(spark, sf001):
    rows = cars.listing_screen(spark, sf001, lambda row: [row["brand"]] * (row["listing_id"] % 2)).collect()
    odd = spark.read.parquet(f"{sf001}/car_listings.parquet").where("listing_id % 2 = 1")
    assert sorted((r.listing_id, r.problems[0]) for r in rows) == sorted(map(tuple, odd.select("listing_id", "brand").collect()))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_price_estimates_beat_the_median(spark, request, which):
    rows = cars.car_price_estimates(spark, request.getfixturevalue(which)).toPandas()
    assert rows["listing_id"].is_unique and (rows["estimate"] > 0).all()
    known = rows.dropna(subset=["price"])
    assert (known["estimate"] - known["price"]).abs().mean() <= 0.6 * (known["price"] - known["price"].median()).abs().mean()


def test_a_listings_own_price_has_no_part_in_its_estimate(spark, sf001, tmp_path):
    """Changed or missing prices, a new order of rows and categories that nobody else has."""
    listings = spark.read.parquet(f"{sf001}/car_listings.parquet").distinct()
    estimates = lambda folder: {r.listing_id: r.estimate for r in cars.car_price_estimates(spark, str(folder)).collect()}
    before = estimates(sf001)
    some = sorted(before)[:4]
    for k, price in enumerate(["77777", None, "n/a"]):
        changed = listings.withColumn("price", F.when(F.col("listing_id") == some[k], F.lit(price)).otherwise(F.col("price")))
        changed.repartition(k + 2, "price").write.parquet(f"{tmp_path}/{k}/car_listings.parquet")
        assert estimates(tmp_path / str(k))[some[k]] == before[some[k]]
    odd = listings.withColumns({"brand": F.lit("unseen"), "yearOfRegistration": F.lit(9999), "price": F.lit(None).cast("string")}).where(
        F.col("listing_id") == some[3])
    listings.where(F.col("listing_id") != some[3]).unionByName(odd).repartition(5).write.parquet(f"{tmp_path}/odd/car_listings.parquet")
    assert estimates(tmp_path / "odd")[some[3]] > 0
