"""Physical plan checks: single scans for profiles, pushed filters, no Python in the hot path."""

import re

import pytest

from quarry.plans import cars, courses, lines, loans, logs

PURE_JOBS = [
    courses.chapter_view_counts, courses.unknown_chapter_views, courses.returning_viewers,
    courses.daily_course_views, courses.approx_course_reach, courses.course_cumulative_minutes,
    courses.course_outline_path, courses.course_minutes_fold, courses.chapter_titles_upper,
    courses.chapter_overlap,
    cars.car_sql_summary, cars.car_brand_filter, cars.car_price_stats, cars.car_grouped_price,
    cars.car_brand_fuel_counts, cars.car_abtest_month_pivot, cars.car_diesel_flag, cars.listing_null_counts,
    cars.newest_listings, cars.listing_row_text, cars.small_listing_ids, cars.car_price_int,
    loans.loan_features, loans.loan_flags, loans.loans_missing_credit, loans.loan_null_counts,
    loans.loan_describe, loans.loan_value_counts, loans.loan_category_index, loans.loan_amount_correlation,
    loans.loan_quantiles, loans.loan_quantiles_approx, loans.rule_confusion_matrix, loans.rule_auc,
    loans.rule_weighted_f1, loans.amount_rule_regression_metrics, loans.area_cluster_sse,
    logs.log_level_count, logs.hourly_level_pivot, logs.log_long_tokens,
    lines.letter_tokens, lines.station_reading_values, lines.station_valid_readings,
    lines.people_age_counts, lines.people_teenagers, lines.people_over_21,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PURE_JOBS, ids=[j.__name__ for j in PURE_JOBS])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas", plan)


@pytest.mark.parametrize("job", [loans.loan_null_counts, loans.loan_describe, loans.loan_value_counts,
                                 loans.loan_amount_correlation, loans.loan_quantiles,
                                 cars.listing_null_counts, cars.car_price_stats],
                         ids=lambda j: j.__name__)
def test_profiles_scan_once(spark, sf001, job):
    assert _plan(job(spark, sf001)).count("FileScan parquet") == 1


@pytest.mark.parametrize("job,pushed", [
    (cars.car_brand_filter, "EqualTo(brand,bmw)"),
    (loans.loans_missing_credit, "IsNull(Credit_History)"),
    (cars.small_listing_ids, "LessThan(listing_id,5)"),
    (courses.returning_viewers, "GreaterThanOrEqual(viewed_at,"),
], ids=["brand", "credit", "small_id", "months"])
def test_filters_reach_the_scan(spark, sf001, job, pushed):
    assert pushed in _plan(job(spark, sf001))


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(courses.course_popularity_frame(spark.read.parquet(f"{sf001}/chapter_views.parquet"),
                                                 spark.read.parquet(f"{sf001}/chapters.parquet")))
    assert "ReadSchema: struct<user_id:bigint,chapter_id:int>" in plan
    assert "viewed_at" not in plan


def test_counts_aggregate_before_shuffle(spark, sf001):
    plan = _plan(logs.log_level_count(spark, sf001))
    assert plan.index("partial_count") > plan.index("Exchange")


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_popular_chapters_are_counted_before_they_are_shuffled(spark, sf001, no_broadcast):
    """Views are only dealt out by chapter alone as counts that the tasks have made."""
    views, chapters = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("chapter_views", "chapters"))
    for df in (courses.course_popularity_frame(views, chapters), courses.unknown_chapter_views(spark, sf001)):
        lines_ = _plan(df).splitlines()
        for at, line in enumerate(lines_):
            if re.search(r"Exchange hashpartitioning\(chapter_id#\d+L?, ", line):
                scan = next(x for x in lines_[at:] if "FileScan" in x)
                assert "user_id" not in scan or "partial_" in lines_[at + 1]


def test_group_spread_needs_no_join(spark, sf001, no_broadcast):
    assert "Join" not in _plan(loans.area_cluster_sse(spark, sf001))


@pytest.mark.parametrize("job", [loans.area_cluster_sse, loans.request_history_match], ids=lambda j: j.__name__)
def test_applications_are_made_distinct_by_hashing(spark, sf001, job):
    assert "SortAggregate" not in _plan(job(spark, sf001))


def test_grid_values_stay_off_the_driver(spark, sf001):
    plan = _plan(loans.loan_area_term_grid(spark, sf001))
    assert "CartesianProduct" in plan and "collect_set" not in plan and "Subquery" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
