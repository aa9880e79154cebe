"""Course catalogue and chapter-view jobs.

``chapters`` is the catalogue (one row per chapter, grouped into courses);
``chapter_views`` is the large fact table of (user, chapter, time) views,
with repeat visits, a heavy crawler account and steeply skewed chapters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.relational import count_rows, intersect_rows, popularity
from quarry.operators.sequences import ordered_fold, running_concat, running_total
from quarry.session import fresh_path
from quarry.sources.tables import read_table, write_table

CHAPTER_ORDER = ["position", "chapter_id"]
UTC = dt.timezone.utc


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chapter_views")


def _chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chapters")


def utc_day(ts: str) -> F.Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / 86_400_000_000).cast("int"))


COURSE_POPULARITY_SQL = """
SELECT c.course_id, count(*) AS views
FROM (SELECT DISTINCT user_id, chapter_id FROM chapter_views WHERE chapter_id IS NOT NULL) v
JOIN chapters c ON v.chapter_id = c.chapter_id
WHERE c.course_id IS NOT NULL
GROUP BY c.course_id
"""


def course_popularity_frame(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """``course_id, views``: distinct (user, chapter) pairs per course."""
    return popularity(views, chapters, "user_id", "chapter_id", "course_id", out="views")


def course_popularity(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Course popularity, written as a table; returns the written table."""
    result = course_popularity_frame(_views(spark, data_dir), _chapters(spark, data_dir))
    path = write_table(result, output or fresh_path(spark, "course_popularity"))
    return spark.read.parquet(path)


CHAPTER_VIEW_COUNTS_SQL = """
SELECT c.chapter_id, c.course_id, coalesce(v.views, 0) AS views
FROM chapters c
LEFT JOIN (SELECT chapter_id, count(*) AS views FROM chapter_views GROUP BY chapter_id) v
  ON c.chapter_id = v.chapter_id
"""


def chapter_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views of every catalogue chapter, 0 for chapters nobody viewed.

    Views are counted per chapter before the join, so the join sees one row
    per chapter on each side however skewed the views are.
    """
    counts = (_views(spark, data_dir).where(F.col("chapter_id").isNotNull())
              .groupBy("chapter_id").agg(count_rows("views")))
    return (_chapters(spark, data_dir).select("chapter_id", "course_id")
            .join(counts, "chapter_id", "left")
            .select("chapter_id", "course_id",
                    F.coalesce(F.col("views"), F.lit(0)).cast("long").alias("views")))


UNKNOWN_CHAPTER_VIEWS_SQL = """
SELECT chapter_id, count(*) AS views, count(DISTINCT user_id) AS users
FROM chapter_views v
WHERE chapter_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM chapters c WHERE c.chapter_id = v.chapter_id)
GROUP BY chapter_id
"""


def unknown_chapter_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and distinct users per chapter id that the catalogue does not hold.

    Views are counted per chapter and user first, so a popular chapter is
    spread over many tasks and reaches the join as one row.
    """
    catalogue = _chapters(spark, data_dir).select("chapter_id")
    by_user = (_views(spark, data_dir).where(F.col("chapter_id").isNotNull())
               .groupBy("chapter_id", "user_id").agg(count_rows("views")))
    counts = by_user.groupBy("chapter_id").agg(F.sum("views").alias("views"), F.count("user_id").alias("users"))
    return counts.join(catalogue, "chapter_id", "left_anti")


RETURNING_VIEWERS_SQL = """
SELECT user_id
FROM chapter_views
WHERE viewed_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND viewed_at < TIMESTAMPTZ '2025-03-01 00:00:00+00'
GROUP BY user_id
HAVING bool_or(viewed_at < TIMESTAMPTZ '2025-02-01 00:00:00+00')
   AND bool_or(viewed_at >= TIMESTAMPTZ '2025-02-01 00:00:00+00')
"""


def returning_viewers(spark: SparkSession, data_dir: str,
                      first_month: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Users with a view in ``first_month`` and in the month after it (UTC).

    The two-month range is a pushed-down scan filter; one grouped pass then
    checks both months per user.
    """
    start = dt.datetime(first_month.year, first_month.month, 1, tzinfo=UTC)
    middle = (start + dt.timedelta(days=32)).replace(day=1)
    end = (middle + dt.timedelta(days=32)).replace(day=1)
    ts = F.col("viewed_at")
    return (_views(spark, data_dir)
            .where((ts >= F.lit(start)) & (ts < F.lit(end)))
            .groupBy("user_id")
            .agg(F.bool_or(ts < F.lit(middle)).alias("_first"),
                 F.bool_or(ts >= F.lit(middle)).alias("_second"))
            .where("_first AND _second")
            .select("user_id"))


CHAPTER_OVERLAP_SQL = """
SELECT user_id, chapter_id FROM chapter_views
WHERE chapter_id IS NOT NULL AND viewed_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND viewed_at < TIMESTAMPTZ '2025-02-01 00:00:00+00'
INTERSECT
SELECT user_id, chapter_id FROM chapter_views
WHERE chapter_id IS NOT NULL AND viewed_at >= TIMESTAMPTZ '2025-02-01 00:00:00+00'
  AND viewed_at < TIMESTAMPTZ '2025-03-01 00:00:00+00'
"""


def chapter_overlap(spark: SparkSession, data_dir: str,
                    first_month: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Distinct (user, chapter) pairs viewed in ``first_month`` and again in the next month (UTC).

    The set intersection of the two monthly slices; each slice is a scan with
    its date range pushed into the Parquet reader, and Spark plans the
    intersection as de-duplicated sides joined by a semi join.
    """
    start = dt.datetime(first_month.year, first_month.month, 1, tzinfo=UTC)
    middle = (start + dt.timedelta(days=32)).replace(day=1)
    end = (middle + dt.timedelta(days=32)).replace(day=1)
    views = _views(spark, data_dir).where(F.col("chapter_id").isNotNull())
    ts = F.col("viewed_at")

    def month(lo, hi):
        return views.where((ts >= F.lit(lo)) & (ts < F.lit(hi))).select("user_id", "chapter_id")

    return intersect_rows(month(start, middle), month(middle, end))


DAILY_COURSE_VIEWS_SQL = """
SELECT c.course_id, CAST(timezone('UTC', v.viewed_at) AS DATE) AS day,
       count(*) AS views, count(DISTINCT v.user_id) AS viewers
FROM chapter_views v JOIN chapters c ON v.chapter_id = c.chapter_id
WHERE c.course_id IS NOT NULL
GROUP BY 1, 2
"""


def _course_views(spark: SparkSession, data_dir: str) -> DataFrame:
    catalogue = _chapters(spark, data_dir).where(F.col("course_id").isNotNull()).select(
        "chapter_id", "course_id")
    return _views(spark, data_dir).where(F.col("chapter_id").isNotNull()).join(catalogue, "chapter_id")


def _course_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``user_id, chapter_id, course_id`` of views; repeated views are gone before the join."""
    pairs = _views(spark, data_dir).where("user_id IS NOT NULL AND chapter_id IS NOT NULL").select("user_id", "chapter_id").distinct()
    return pairs.join(_chapters(spark, data_dir).where("course_id IS NOT NULL").select("chapter_id", "course_id"), "chapter_id")


def daily_course_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and distinct viewers per course and UTC day."""
    return (_course_views(spark, data_dir)
            .groupBy("course_id", utc_day("viewed_at").alias("day"))
            .agg(count_rows("views"), F.count_distinct("user_id").alias("viewers")))


def approx_course_reach(spark: SparkSession, data_dir: str, log_size: int = 14) -> DataFrame:
    """Estimated distinct viewers per course from mergeable HyperLogLog sketches of ``2**log_size`` cells.

    With 14 the standard error is below 1%, for courses with few viewers far
    less, so estimates stay inside a 5% band.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_size))
    return _course_views(spark, data_dir).groupBy("course_id").agg(sketch.cast("double").alias("viewers_estimate"))


COURSE_CUMULATIVE_MINUTES_SQL = """
SELECT course_id, chapter_id, position,
       CAST(sum(coalesce(minutes, 0)) OVER (PARTITION BY course_id ORDER BY position, chapter_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS elapsed_minutes
FROM chapters
WHERE course_id IS NOT NULL
"""


def course_cumulative_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of chapter minutes through each course, missing minutes as 0."""
    chapters = _chapters(spark, data_dir).where(F.col("course_id").isNotNull())
    return (running_total(chapters, ["course_id"], CHAPTER_ORDER, "minutes", out="elapsed_minutes")
            .select("course_id", "chapter_id", "position",
                    F.col("elapsed_minutes").cast("long").alias("elapsed_minutes")))


COURSE_OUTLINE_PATH_SQL = """
SELECT course_id, chapter_id,
       array_to_string(list(title) OVER (PARTITION BY course_id ORDER BY position, chapter_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), '') AS path
FROM chapters
WHERE course_id IS NOT NULL
"""


def course_outline_path(spark: SparkSession, data_dir: str, seed: str = "",
                        separator: str = "") -> DataFrame:
    """For each chapter, ``seed`` then the course's titles up to it, joined by ``separator``."""
    chapters = _chapters(spark, data_dir).where(F.col("course_id").isNotNull())
    return (running_concat(chapters, ["course_id"], CHAPTER_ORDER, "title", seed=seed,
                           sep=separator, out="path")
            .select("course_id", "chapter_id", "path"))


COURSE_OUTLINE_SUFFIX_SQL = """
SELECT course_id, chapter_id,
       array_to_string(list(title) OVER (PARTITION BY course_id ORDER BY position, chapter_id
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), '') AS path
FROM chapters
WHERE course_id IS NOT NULL
"""


def course_outline_suffix(spark: SparkSession, data_dir: str, seed: str = "",
                          separator: str = "") -> DataFrame:
    """For each chapter, its title and the course's later titles in order, then ``seed``.

    The right-to-left counterpart of ``course_outline_path``: the last
    chapter's path is its own title followed by the seed.
    """
    chapters = _chapters(spark, data_dir).where(F.col("course_id").isNotNull())
    return (running_concat(chapters, ["course_id"], CHAPTER_ORDER, "title", seed=seed,
                           sep=separator, reverse=True, out="path")
            .select("course_id", "chapter_id", "path"))


COURSE_MINUTES_FOLD_SQL = """
WITH m AS (
  SELECT course_id, CAST(minutes AS BIGINT) AS m,
         row_number() OVER (PARTITION BY course_id ORDER BY position, chapter_id) AS rn
  FROM chapters WHERE course_id IS NOT NULL AND minutes IS NOT NULL)
SELECT course_id, CAST(sum(m) AS BIGINT) AS total,
       CAST(2 * sum(CASE WHEN rn = 1 THEN m END) - sum(m) AS BIGINT) AS left_difference,
       CAST(sum(CASE WHEN rn % 2 = 1 THEN m ELSE -m END) AS BIGINT) AS right_difference
FROM m GROUP BY course_id
"""


def course_minutes_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, left-subtraction and right-subtraction folds of chapter minutes per course."""
    chapters = _chapters(spark, data_dir).where(F.col("course_id").isNotNull())
    return ordered_fold(chapters, ["course_id"], CHAPTER_ORDER, "minutes")


def chapter_titles_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles upper-cased by Unicode rules ('ß' becomes 'SS')."""
    return _chapters(spark, data_dir).select("chapter_id", F.upper("title").alias("title_upper"))


def stream_course_popularity(spark: SparkSession, data_dir: str, output: str | None = None,
                             checkpoint: str | None = None, trigger: dict | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Course popularity kept current while chapter views arrive as a stream.

    Each batch's changed course counts are logged under ``output``; the
    checkpoint holds the pairs already seen, so a stop and restart neither
    loses nor double-counts a pair. The run stops once the views present have
    been processed. The returned counts equal ``course_popularity`` over the same rows.
    """
    from pyspark.sql import types as T

    from quarry.sources.tables import stream_table
    from quarry.streaming.courses import streaming_popularity
    from quarry.streaming.sinks import latest_by_key, run_until_caught_up, start_update_log

    output = output or fresh_path(spark, "stream_course_popularity")
    checkpoint = checkpoint or fresh_path(spark, "stream_course_popularity-checkpoint")
    views = stream_table(spark, data_dir, "chapter_views", max_files_per_trigger=max_files_per_trigger)
    counts = streaming_popularity(views, _chapters(spark, data_dir))
    run_until_caught_up(start_update_log(counts, output, checkpoint, ["course_id"], trigger), trigger)
    schema = T.StructType([*counts.schema.fields, T.StructField("batch_id", T.LongType())])
    return latest_by_key(spark, output, ["course_id"], schema).select("course_id", "views")


_VIEWED_SQL = """
SELECT DISTINCT v.user_id, c.course_id, c.chapter_id
FROM chapter_views v JOIN chapters c ON v.chapter_id = c.chapter_id WHERE c.course_id IS NOT NULL
"""

COURSE_ALSO_VIEWED_SQL = f"""
WITH u AS (SELECT DISTINCT user_id, course_id FROM ({_VIEWED_SQL})),
s AS (SELECT a.course_id, b.course_id AS other_course_id, count(*) AS shared_viewers
      FROM u a JOIN u b ON a.user_id = b.user_id AND a.course_id <> b.course_id GROUP BY 1, 2),
r AS (SELECT course_id, CAST(row_number() OVER (PARTITION BY course_id ORDER BY shared_viewers DESC, other_course_id) AS INTEGER) AS rank,
             other_course_id, shared_viewers FROM s)
SELECT * FROM r WHERE rank <= 5
"""


def course_also_viewed(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every course, the ``k`` other courses that most of its viewers also viewed.

    Each pair of courses of a user is made once and counted in the tasks; the
    written (user, course) table lets adaptive execution split very active users.
    """
    viewed = _course_pairs(spark, data_dir).select("user_id", "course_id").distinct()
    viewed = spark.read.parquet(write_table(viewed, fresh_path(spark, "course_viewers")))
    other = viewed.withColumnRenamed("course_id", "other_course_id")
    pairs = (viewed.join(other, "user_id").where("course_id < other_course_id")
             .groupBy("course_id", "other_course_id").agg(count_rows("shared_viewers")))
    both = F.explode(F.array(F.struct("course_id", "other_course_id"), F.struct(
        F.col("other_course_id").alias("course_id"), F.col("course_id").alias("other_course_id"))))
    ranked = Window.partitionBy("course_id").orderBy(F.desc("shared_viewers"), "other_course_id")
    return (pairs.select(both.alias("pair"), "shared_viewers").select("pair.*", "shared_viewers")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("course_id", "rank", "other_course_id", "shared_viewers"))


COURSE_COMPLETION_SQL = f"""
WITH t AS (SELECT course_id, count(*) AS chapters_total FROM chapters WHERE course_id IS NOT NULL GROUP BY 1),
u AS (SELECT course_id, user_id, count(*) AS seen FROM ({_VIEWED_SQL}) GROUP BY 1, 2)
SELECT t.course_id, t.chapters_total, count(u.user_id) AS viewers,
       count(*) FILTER (WHERE u.seen = t.chapters_total) AS finishers, avg(u.seen / t.chapters_total) AS mean_share
FROM t LEFT JOIN u ON u.course_id = t.course_id GROUP BY 1, 2
"""


def course_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers of every course, those who viewed all its chapters, and the mean share of chapters viewed.

    Viewers are counted by the number of chapters they saw, so the join with
    the courses' totals sees at most one row per course and such number.
    """
    totals = (_chapters(spark, data_dir).where(F.col("course_id").isNotNull())
              .groupBy("course_id").agg(count_rows("chapters_total")))
    seen = (_course_pairs(spark, data_dir).groupBy("course_id", "user_id").agg(count_rows("seen"))
            .groupBy("course_id", "seen").agg(count_rows("users")))
    users = F.sum("users")
    return (totals.join(seen, "course_id", "left").groupBy("course_id", "chapters_total").agg(
        F.coalesce(users, F.lit(0)).alias("viewers"),
        F.coalesce(F.sum(F.when(F.col("seen") == F.col("chapters_total"), F.col("users"))), F.lit(0)).alias("finishers"),
        (F.sum(F.col("users") * F.col("seen")) / (users * F.first("chapters_total"))).alias("mean_share")))


COURSE_RESUME_SQL = """
WITH c AS (SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY position, chapter_id) AS place,
                  count(*) OVER (PARTITION BY course_id) AS size FROM chapters WHERE course_id IS NOT NULL),
v AS (SELECT user_id, chapter_id, max(viewed_at) AS latest FROM chapter_views GROUP BY ALL),
s AS (SELECT user_id, course_id, max(latest) AS last_viewed_at, arg_max(place, (latest, place)) AS last_place, count(*) AS seen, any_value(size) AS size
      FROM v JOIN c USING (chapter_id) GROUP BY ALL HAVING count(*) < any_value(size)),
n AS (SELECT s.user_id, s.course_id, coalesce(min(c.place) FILTER (WHERE c.place > last_place), min(c.place)) AS next_place
      FROM s JOIN c USING (course_id) LEFT JOIN v ON v.user_id = s.user_id AND v.chapter_id = c.chapter_id WHERE v.chapter_id IS NULL GROUP BY ALL)
SELECT s.user_id, s.course_id, last_viewed_at, l.chapter_id AS last_chapter_id, f.chapter_id AS next_chapter_id, s.size - seen AS chapters_left
FROM s JOIN n USING (user_id, course_id) JOIN c l ON l.course_id = s.course_id AND l.place = last_place
JOIN c f ON f.course_id = s.course_id AND f.place = next_place
"""


def course_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every learner should go on in each course that they have started but not finished.

    That is the next chapter after the latest one viewed that is still new to
    them, or else the first new one. A learner's views shrink to one row per
    chapter, in the tasks, before they meet the catalogue.
    """
    courses = (_chapters(spark, data_dir).where("course_id IS NOT NULL").groupBy("course_id")
               .agg(F.array_sort(F.collect_list(F.struct(*CHAPTER_ORDER)))["chapter_id"].alias("chapters")))
    places = courses.select("course_id", F.posexplode("chapters").alias("place", "chapter_id"))
    latest = (_views(spark, data_dir).where("user_id IS NOT NULL AND chapter_id IS NOT NULL")
              .groupBy("user_id", "chapter_id").agg(F.max("viewed_at").alias("at")))
    started = latest.join(places, "chapter_id").groupBy("user_id", "course_id").agg(
        F.max(F.struct("at", "place")).alias("last"), F.collect_list("chapter_id").alias("seen"))
    left = started.join(courses, "course_id").withColumn("new", F.array_except("chapters", "seen")).where(F.size("new") > 0)
    later = F.array_intersect(F.slice("chapters", F.col("last.place") + 2, F.size("chapters")), "new")
    return left.select("user_id", "course_id", F.col("last.at").alias("last_viewed_at"),
                       F.get("chapters", F.col("last.place")).alias("last_chapter_id"),
                       F.coalesce(F.get(later, F.lit(0)), F.get("new", F.lit(0))).alias("next_chapter_id"),
                       F.size("new").cast("long").alias("chapters_left"))


VIEWER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', viewed_at AT TIME ZONE 'UTC') AS DATE) AS week FROM chapter_views),
c AS (SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM w),
s AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM c GROUP BY 1),
g AS (SELECT *, unnest(range(0, (SELECT max(week) FROM w) - cohort_week + 1, 7)) // 7 AS weeks_later FROM s)
SELECT g.cohort_week, CAST(weeks_later AS INTEGER) AS weeks_later, cohort_size, count(user_id) AS active, count(user_id) / cohort_size AS share
FROM g LEFT JOIN c ON c.cohort_week = g.cohort_week AND c.week = g.cohort_week + CAST(weeks_later * 7 AS INTEGER)
GROUP BY g.cohort_week, weeks_later, cohort_size
"""


def viewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the users who began in one week came back in each later week.

    Users are reduced to their active weeks in the tasks, however often they viewed.
    """
    day = utc_day("viewed_at")
    weeks = _views(spark, data_dir).where("user_id IS NOT NULL").select("user_id", F.date_sub(day, F.weekday(day)).alias("week")).distinct()
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"), F.collect_list("week").alias("weeks"))
    active = (cohorts.select("cohort_week", F.explode("weeks").alias("week")).groupBy("cohort_week", "week").agg(count_rows("active")))
    active = spark.read.parquet(write_table(active, fresh_path(spark, "active-weeks")))
    last = active.agg(F.max("week")).first()[0]
    every = F.explode(F.sequence(F.col("cohort_week"), F.lit(last).cast("date"), F.expr("INTERVAL 7 DAYS"))).alias("week")
    grid = active.where("week = cohort_week").select("cohort_week", F.col("active").alias("cohort_size"), every)
    came = F.coalesce("active", F.lit(0))
    return grid.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"), "cohort_size",
        came.alias("active"), (came / F.col("cohort_size")).alias("share"))


VIEWING_SESSIONS_SQL = """
WITH b AS (SELECT *, CASE WHEN viewed_at - lag(viewed_at) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
           FROM chapter_views WINDOW w AS (PARTITION BY user_id ORDER BY viewed_at)),
s AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY viewed_at RANGE UNBOUNDED PRECEDING) AS session FROM b)
SELECT user_id, min(viewed_at) AS started_at, max(viewed_at) AS ended_at, count(*) AS views, count(DISTINCT chapter_id) AS chapters
FROM s GROUP BY user_id, session
"""


def viewing_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sittings: runs of a user's views with at most ``gap_minutes`` between one and the next.

    Time is cut into slots as long as the gap. Views of one slot are always in
    one sitting, so they are added up first, in the tasks; only a user's slots
    are put in order, which keeps even the busiest account small.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros("viewed_at")
    slots = _views(spark, data_dir).groupBy("user_id", F.floor(at / gap).alias("slot"), "chapter_id").agg(
        F.min("viewed_at").alias("first"), F.max("viewed_at").alias("last"), count_rows("views"))
    slots = spark.read.parquet(write_table(slots, fresh_path(spark, "view-slots")))
    order = Window.partitionBy("user_id").orderBy("slot")
    begins = F.coalesce(F.unix_micros("first") - F.unix_micros(F.lag("last").over(order)) > gap, F.lit(True))
    sittings = (slots.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("views").alias("views"))
                .withColumn("begins", begins)
                .withColumn("started_at", F.max(F.when(F.col("begins"), F.col("first"))).over(order)))
    chapters = (slots.where("chapter_id IS NOT NULL").join(sittings.select("user_id", "slot", "started_at"), ["user_id", "slot"])
                .select("user_id", "started_at", "chapter_id").distinct().groupBy("user_id", "started_at").agg(count_rows("chapters")))
    whole = sittings.groupBy("user_id", "started_at").agg(F.max("last").alias("ended_at"), F.sum("views").alias("views"))
    return whole.join(chapters, ["user_id", "started_at"], "left").select(
        "user_id", "started_at", "ended_at", "views", F.coalesce("chapters", F.lit(0)).alias("chapters"))
