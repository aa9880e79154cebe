import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.plans import courses
from quarry.operators.relational import popularity
from quarry.operators.sequences import ordered_fold, running_concat, running_total
from tests.sql_compare import assert_matches_sql

SQL_JOBS = [
    (courses.course_resume, courses.COURSE_RESUME_SQL),
    (courses.viewer_retention, courses.VIEWER_RETENTION_SQL),
    (courses.viewing_sessions, courses.VIEWING_SESSIONS_SQL),
    (courses.course_also_viewed, courses.COURSE_ALSO_VIEWED_SQL),
    (courses.course_completion, courses.COURSE_COMPLETION_SQL),
    (courses.course_outline_suffix, courses.COURSE_OUTLINE_SUFFIX_SQL),
    (courses.chapter_overlap, courses.CHAPTER_OVERLAP_SQL),
    (courses.course_popularity, courses.COURSE_POPULARITY_SQL),
    (courses.chapter_view_counts, courses.CHAPTER_VIEW_COUNTS_SQL),
    (courses.unknown_chapter_views, courses.UNKNOWN_CHAPTER_VIEWS_SQL),
    (courses.returning_viewers, courses.RETURNING_VIEWERS_SQL),
    (courses.daily_course_views, courses.DAILY_COURSE_VIEWS_SQL),
    (courses.course_cumulative_minutes, courses.COURSE_CUMULATIVE_MINUTES_SQL),
    (courses.course_outline_path, courses.COURSE_OUTLINE_PATH_SQL),
    (courses.course_minutes_fold, courses.COURSE_MINUTES_FOLD_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_course_jobs_match_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_popularity_counts_distinct_pairs_not_users(spark):
    views = spark.createDataFrame(
        [(14, 96), (14, 97), (13, 96), (13, 96), (13, 96), (14, 99), (13, 100), (15, None)],
        "user_id long, chapter_id int")
    chapters = spark.createDataFrame(
        [(c, 1) for c in (96, 97, 98)] + [(99, 2)] + [(c, 3) for c in range(100, 110)] + [(200, None)],
        "chapter_id int, course_id long")
    got = {r.course_id: r.views for r in popularity(views, chapters, "user_id", "chapter_id", "course_id").collect()}
    assert got == {1: 3, 2: 1, 3: 1}


def test_course_popularity_writes_table(spark, sf001, tmp_path):
    out = str(tmp_path / "popularity")
    df = courses.course_popularity(spark, sf001, output=out)
    assert spark.read.parquet(out).count() == df.count() > 0


def test_folds_of_one_to_four(spark):
    df = spark.createDataFrame([(1, i, i) for i in (1, 2, 3, 4)], "k int, pos int, m int")
    row = ordered_fold(df, ["k"], ["pos"], "m").first()
    assert (row.total, row.left_difference, row.right_difference) == (10, -8, -2)
    single = ordered_fold(df.where("pos = 3"), ["k"], ["pos"], "m").first()
    assert (single.total, single.left_difference, single.right_difference) == (3, 3, 3)


def test_running_total_with_seed(spark):
    df = spark.createDataFrame([(1, i, i) for i in (1, 2, 3, 4)], "k int, pos int, m int")
    got = [r.running_total for r in running_total(df, ["k"], ["pos"], "m", seed=10).orderBy("pos").collect()]
    assert got == [11, 13, 16, 20]


def test_running_concat_both_directions(spark):
    df = spark.createDataFrame([(1, 1, "A"), (1, 2, "B"), (1, 3, "C")], "k int, pos int, t string")
    left = [r.path for r in running_concat(df, ["k"], ["pos"], "t", seed="Z").orderBy("pos").collect()]
    right = [r.path for r in running_concat(df, ["k"], ["pos"], "t", seed="Z", reverse=True).orderBy("pos").collect()]
    assert left == ["ZA", "ZAB", "ZABC"]
    assert right == ["ABCZ", "BCZ", "CZ"]


def test_titles_upper_unicode(spark, sf001):
    df = courses.chapter_titles_upper(spark, sf001)
    assert df.count() == spark.read.parquet(f"{sf001}/chapters.parquet").count()
    probe = spark.createDataFrame([("straße é",)], "t string").select(F.upper("t")).first()[0]
    assert probe == "STRASSE É"


def test_approx_reach_within_five_percent(spark, sf001):
    est = {r.course_id: r.viewers_estimate for r in courses.approx_course_reach(spark, sf001).collect()}
    views = spark.read.parquet(f"{sf001}/chapter_views.parquet").where("chapter_id is not null")
    chapters = spark.read.parquet(f"{sf001}/chapters.parquet").where("course_id is not null")
    exact = {r.course_id: r.n for r in views.join(chapters, "chapter_id").groupBy("course_id")
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_returning_viewers_other_month(spark, sf001):
    df = courses.returning_viewers(spark, sf001, first_month=dt.date(2025, 2, 1))
    views = spark.read.parquet(f"{sf001}/chapter_views.parquet").where("viewed_at >= '2025-02-01' AND viewed_at < '2025-04-01'")
    months = views.groupBy("user_id").agg(F.count_distinct(F.month("viewed_at")).alias("n")).where("n = 2")
    assert {r.user_id for r in df.collect()} == {r.user_id for r in months.collect()} != set()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_titles_upper_match_unicode_rules(spark, request, which):
    data_dir = request.getfixturevalue(which)
    titles = {r.chapter_id: r.title for r in spark.read.parquet(f"{data_dir}/chapters.parquet").collect()}
    got = {r.chapter_id: r.title_upper for r in courses.chapter_titles_upper(spark, data_dir).collect()}
    assert got == {k: v.upper() for k, v in titles.items()}


def test_popularity_with_a_hot_user_and_chapter(spark):
    import random
    rng = random.Random(11)
    chapters = [(c, 1000 + c // 10) for c in range(200)] + [(999, None)]
    views = []
    for i in range(30000):
        if i % 3 == 0:
            user = 42  # one account holds a third of all views
        else:
            user = rng.randint(1, 5000)
        chapter = 7 if i % 2 == 0 else rng.choice([rng.randint(0, 199), 999, 555, None])
        views.append((user, chapter))
    v = spark.createDataFrame(views, "user_id long, chapter_id int").repartition(16)
    c = spark.createDataFrame(chapters, "chapter_id int, course_id long")
    got = {r.course_id: r.views for r in courses.course_popularity_frame(v, c).collect()}
    course_of = {ch: co for ch, co in chapters}
    pairs = {(u, ch) for u, ch in views if ch is not None and course_of.get(ch) is not None}
    want = {}
    for _, ch in pairs:
        want[course_of[ch]] = want.get(course_of[ch], 0) + 1
    assert got == want
