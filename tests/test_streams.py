import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest

from quarry.plans import courses, logs
from tests.sql_compare import assert_matches_sql, spark_rows

SQL_JOBS = [
    (logs.stream_log_levels, logs.STREAM_LOG_LEVELS_SQL),
    (logs.stream_level_sliding_count, logs.STREAM_LEVEL_SLIDING_COUNT_SQL),
    (logs.stream_level_tumbling_count, logs.STREAM_LEVEL_TUMBLING_COUNT_SQL),
    (logs.stream_message_volume, logs.STREAM_MESSAGE_VOLUME_SQL),
    (courses.stream_course_popularity, courses.COURSE_POPULARITY_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_jobs_match_batch_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir, trigger={"availableNow": True}), sql, data_dir)


def _chunked_table(src: str, dest_dir: str, name: str, sort_key: str, chunks: int, upto: int) -> None:
    """Copy a table as ``chunks`` time-ordered part files, writing only the first ``upto``."""
    table = pq.read_table(src).sort_by(sort_key)
    folder = os.path.join(dest_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // chunks)
    for i in range(upto):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_sliding_count_survives_restart_across_batches(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001", "log_lines.parquet")
    data_dir = str(tmp_path / "in")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _chunked_table(src, data_dir, "log_lines", "received_at", 4, 2)
    logs.stream_level_sliding_count(spark, data_dir, output=out, checkpoint=ck,
                                    trigger={"availableNow": True}, max_files_per_trigger=1)
    _chunked_table(src, data_dir, "log_lines", "received_at", 4, 4)
    again = logs.stream_level_sliding_count(spark, data_dir, output=out, checkpoint=ck,
                                            trigger={"availableNow": True}, max_files_per_trigger=1)
    batches = {p for p in os.listdir(out) if p.startswith("batch_id=")}
    assert len(batches) >= 4
    assert_matches_sql(again, logs.STREAM_LEVEL_SLIDING_COUNT_SQL, os.path.join(data_root, "sf0.001"))


def test_late_row_within_watermark_is_counted(spark, tmp_path):
    import pyarrow as pa

    folder = tmp_path / "in" / "log_lines.parquet"
    folder.mkdir(parents=True)
    t0 = dt.datetime(2025, 3, 4, 12, 0, 0, tzinfo=dt.timezone.utc)
    schema = pa.schema([("received_at", pa.timestamp("us", tz="UTC")), ("value", pa.string())])
    first = [(t0 + dt.timedelta(minutes=m), "WARN , x") for m in range(0, 40, 5)]
    late = [(t0 + dt.timedelta(minutes=15, seconds=1), "WARN , late")]
    pq.write_table(pa.Table.from_pylist([dict(received_at=a, value=b) for a, b in first], schema),
                   str(folder / "part-000.parquet"))
    pq.write_table(pa.Table.from_pylist([dict(received_at=a, value=b) for a, b in late], schema),
                   str(folder / "part-001.parquet"))
    result = logs.stream_level_sliding_count(spark, str(tmp_path / "in"), trigger={"availableNow": True},
                                             max_files_per_trigger=1)
    total = sum(r["count"] for r in result.collect())
    assert total == 6 * (len(first) + len(late))


def test_course_popularity_stream_restart_does_not_double_count(spark, data_root, tmp_path):
    src_dir = os.path.join(data_root, "sf0.001")
    data_dir = str(tmp_path / "in")
    os.makedirs(data_dir)
    os.symlink(os.path.join(src_dir, "chapters.parquet"), os.path.join(data_dir, "chapters.parquet"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    src = os.path.join(src_dir, "chapter_views.parquet")
    _chunked_table(src, data_dir, "chapter_views", "viewed_at", 3, 2)
    courses.stream_course_popularity(spark, data_dir, output=out, checkpoint=ck,
                                     trigger={"availableNow": True}, max_files_per_trigger=1)
    _chunked_table(src, data_dir, "chapter_views", "viewed_at", 3, 3)
    again = courses.stream_course_popularity(spark, data_dir, output=out, checkpoint=ck,
                                             trigger={"availableNow": True}, max_files_per_trigger=1)
    batch = courses.course_popularity_frame(spark.read.parquet(src), spark.read.parquet(
        os.path.join(src_dir, "chapters.parquet")))
    assert spark_rows(again) == spark_rows(batch)


def test_text_line_stream_keys_levels(spark, tmp_path):
    from quarry.streaming.logs import line_stream, stream_levels

    folder = tmp_path / "lines"
    folder.mkdir()
    (folder / "a.txt").write_text("WARN , x\nINFO , y\n")
    (folder / "b.txt").write_text("WARN , z\nFETAL , w\n")
    levels = stream_levels(line_stream(spark, "text", path=str(folder)))
    query = (levels.writeStream.format("memory").queryName("levels_from_text")
             .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    query.awaitTermination()
    got = sorted(r.level for r in spark.sql("SELECT level FROM levels_from_text").collect())
    assert got == ["FETAL", "INFO", "WARN", "WARN"]


def test_default_ten_second_trigger_run_is_complete(spark, sf001):
    assert_matches_sql(logs.stream_level_sliding_count(spark, sf001), logs.STREAM_LEVEL_SLIDING_COUNT_SQL, sf001)
    assert_matches_sql(courses.stream_course_popularity(spark, sf001), courses.COURSE_POPULARITY_SQL, sf001)


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_restart_after_an_interrupted_batch_reads_what_waited(spark, data_root, tmp_path, job, sql):
    """The checkpoint lacks its last commit, and another file has arrived meanwhile."""
    source, data_dir = os.path.join(data_root, "sf0.001"), str(tmp_path / "in")
    table, order = ("chapter_views", "viewed_at") if job is courses.stream_course_popularity else ("log_lines", "received_at")
    os.makedirs(data_dir)
    os.symlink(os.path.join(source, "chapters.parquet"), os.path.join(data_dir, "chapters.parquet"))
    places = {"output": str(tmp_path / "out"), "checkpoint": str(tmp_path / "first")}
    _chunked_table(os.path.join(source, f"{table}.parquet"), data_dir, table, order, 3, 2)
    job(spark, data_dir, **places)
    places["checkpoint"] = str(tmp_path / "second")
    commits = sorted((tmp_path / "first" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    shutil.copytree(tmp_path / "first", places["checkpoint"], ignore=lambda folder, names: [
        name for name in names if folder.endswith("commits") and commits[-1].name in name])
    _chunked_table(os.path.join(source, f"{table}.parquet"), data_dir, table, order, 3, 3)
    assert_matches_sql(job(spark, data_dir, **places), sql, source)


def test_unreadable_log_is_an_error(spark, tmp_path):
    from quarry.streaming.sinks import latest_by_key

    schema = "k long, n long, batch_id long"
    assert latest_by_key(spark, str(tmp_path / "none"), ["k"], spark.createDataFrame([], schema).schema).collect() == []
    (tmp_path / "log" / "batch_id=0").mkdir(parents=True)
    (tmp_path / "log" / "batch_id=0" / "part-0.parquet").write_bytes(b"not parquet")
    with pytest.raises(Exception):
        latest_by_key(spark, str(tmp_path / "log"), ["k"], spark.createDataFrame([], schema).schema).collect()


@pytest.fixture
def update_log(spark, tmp_path):
    """An update log of 30 batches, each changing some of 40 keys, and its current result."""
    from pyspark.sql import functions as F

    output, current = str(tmp_path / "log"), {}
    for batch in range(30):
        rows = spark.range(batch % 7, 40, 3).select("id", (F.col("id") * 1000 + batch).alias("n"), F.lit(batch).cast("long").alias("batch_id"))
        rows.write.parquet(f"{output}/batch_id={batch}")
        current |= {row.id: row.n for row in rows.collect()}
    return output, current


def _current(spark, output):
    from quarry.streaming.sinks import latest_by_key

    return {row.id: row.n for row in latest_by_key(spark, output, ["id"]).collect()}


def test_snapshot_bounds_what_is_read(spark, update_log):
    from quarry.streaming import sinks

    output, current = update_log
    assert sinks.snapshot_due(spark, output) and _current(spark, output) == current
    sinks.write_snapshot(spark, output, ["id"])
    snapshot, batches = sinks.log_parts(spark, output)
    assert "upto=29/" in snapshot and not batches and not sinks.snapshot_due(spark, output)
    assert _current(spark, output) == current
    spark.createDataFrame([(5, -1, 30), (99, 7, 30)], "id long, n long, batch_id long").write.parquet(f"{output}/batch_id=30")
    assert {file.rpartition("/")[0] for file in sinks.latest_by_key(spark, output, ["id"]).inputFiles()} == {
        part.replace("file:/", "file:///") for part in (snapshot, f"file:{output}/batch_id=30")}
    assert _current(spark, output) == current | {5: -1, 99: 7}
    sinks.write_snapshot(spark, output, ["id"])
    assert _current(spark, output) == current | {5: -1, 99: 7}


def test_interrupted_snapshot_and_repeated_batch_change_nothing(spark, update_log):
    from quarry.streaming import sinks

    output, current = update_log
    unfinished = os.path.join(output, "snapshots", "upto=29", "stopped")
    os.makedirs(unfinished)
    shutil.copy(next(os.path.join(output, "batch_id=0", name) for name in os.listdir(os.path.join(output, "batch_id=0"))
                     if name.endswith(".parquet")), unfinished)
    assert _current(spark, output) == current
    sinks.write_snapshot(spark, output, ["id"])
    assert _current(spark, output) == current
    spark.read.parquet(f"{output}/batch_id=29").write.mode("append").parquet(f"{output}/batch_id=29")
    assert _current(spark, output) == current


def test_stream_takes_snapshots_while_it_runs(spark, data_root, tmp_path, monkeypatch):
    from quarry.streaming import sinks

    monkeypatch.setattr(sinks, "FEWEST_BATCHES", 2)
    source, data_dir = os.path.join(data_root, "sf0.001"), str(tmp_path / "in")
    _chunked_table(os.path.join(source, "log_lines.parquet"), data_dir, "log_lines", "received_at", 5, 5)
    result = logs.stream_message_volume(spark, data_dir, output=str(tmp_path / "out"), trigger={"availableNow": True}, max_files_per_trigger=1)
    assert_matches_sql(result, logs.STREAM_MESSAGE_VOLUME_SQL, source)
    assert sinks.log_parts(spark, str(tmp_path / "out"))[0]


def test_log_files_become_a_typed_table_across_restarts(spark, tmp_path):
    """Log lines made up for this test; files arrive between runs, and one run stops before its last commit."""
    time = "Tue Mar 04 12:59:50 UTC 2025"
    files = [
        [f"WARN , {time}", f"info,{time}, a , b ,", "", "no comma"],
        [f"WARN , {time}", f"  ,  Xyz Feb 28 00:00:00 UTC 2024  ,", "ERROR , Fri Feb 30 00:00:00 UTC 2024", f"a,b,{time}"],
        [f"FETAL,{time}", "late , Tue Mar 04 25:00:00 UTC 2025"],
    ]
    folder, places = tmp_path / "in", {"output": str(tmp_path / "out"), "checkpoint": str(tmp_path / "first")}
    folder.mkdir()
    for k, lines in enumerate(files[:2]):
        (folder / f"{k}.log").write_text("\n".join(lines) + "\n")
    logs.stream_log_files(spark, str(folder), **places, max_files_per_trigger=1)
    commits = sorted((tmp_path / "first" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    assert len(commits) == 2
    shutil.copytree(places["checkpoint"], tmp_path / "second", ignore=lambda at, names: [
        name for name in names if at.endswith("commits") and commits[-1].name in name])
    (folder / "2.log").write_text("\n".join(files[2]) + "\n")
    got = logs.stream_log_files(spark, str(folder), **places | {"checkpoint": str(tmp_path / "second")})
    sent = dt.datetime(2025, 3, 4, 12, 59, 50)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([
        ("WARN", sent, None), ("info", sent, "a , b ,"), ("WARN", sent, None), ("", dt.datetime(2024, 2, 28), ""), ("FETAL", sent, None)], key=repr)
    aside = spark.read.parquet(places["output"]).where("NOT message")
    assert sorted(r.line for r in aside.collect()) == sorted(["", "no comma", files[1][2], files[1][3], files[2][1]])
