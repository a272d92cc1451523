"""Streaming summaries and incremental merges: results and restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time

import pytest
from oracle import assert_same

from learnlog.schema import ANSWER_LOG
from learnlog.streaming import incremental, progress

STREAMS = [
    ("stream_user_progress", progress.stream_user_progress, progress.STREAM_USER_PROGRESS_SQL),
    ("stream_tag_rates", progress.stream_tag_rates, progress.STREAM_TAG_RATES_SQL),
    ("stream_hourly_activity", progress.stream_hourly_activity, progress.STREAM_HOURLY_ACTIVITY_SQL),
]


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", STREAMS, ids=[s[0] for s in STREAMS])
def test_stream_converges_to_batch_result(spark, request, data, name, job, sql):
    d = request.getfixturevalue(data)
    assert assert_same(job(spark, d), d, sql) > 0


def test_stream_restart_does_not_double_count(spark, odd, tmp_path):
    work = str(tmp_path / "progress")
    first = progress.stream_user_progress(spark, odd, work_dir=work)
    assert assert_same(first, odd, progress.STREAM_USER_PROGRESS_SQL) > 0
    again = progress.stream_user_progress(spark, odd, work_dir=work)
    assert assert_same(again, odd, progress.STREAM_USER_PROGRESS_SQL) > 0


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_upsert_summary(spark, request, data):
    d = request.getfixturevalue(data)
    got = incremental.upsert_user_summary(spark, d, n_batches=3)
    assert assert_same(got, d, incremental.UPSERT_USER_SUMMARY_SQL) > 0


def test_incremental_prior_stats(spark, odd):
    got = incremental.incremental_user_prior_stats(spark, odd, n_batches=3, rows_per_chunk=400)
    assert assert_same(got, odd, incremental.INCREMENTAL_USER_PRIOR_STATS_SQL) > 0


def test_merge_resumes_after_a_stop(spark, odd, tmp_path):
    work = str(tmp_path / "upsert")
    log = incremental.BatchLog(spark, work)
    raw = incremental.read_answer_logs(spark, odd)
    batches = incremental.plan_batches(raw, 3)
    # Stop after the first batch: its rows are stored and committed.
    new_rows = log.new_clean_rows(raw, batches[0])
    version = f"{work}/summary/v=0"
    incremental._summary_merge(None, new_rows, log, batches[0]).write.parquet(version)
    log.commit(batches[0], version)
    # A second batch that wrote its rows but was never committed.
    log.new_clean_rows(raw, batches[1])
    assert log.committed() == {0}
    resumed = incremental.upsert_user_summary(spark, odd, work_dir=work, n_batches=3)
    assert assert_same(resumed, odd, incremental.UPSERT_USER_SUMMARY_SQL) > 0
    assert log.committed() == {0, 1, 2}


def test_rows_two_weeks_late_still_count(spark, tmp_path):
    """A file delivered after newer rows, holding answers 14 days older, is still counted."""
    # Made-up answers for the test: three recent ones, then two from two weeks before.
    newer = [(i, 1, "A010001001", "A010000001", 1, dt.datetime(2020, 6, 20, 10, 0, i), 5) for i in range(3)]
    older = [(10 + i, 2, "A010001002", "A010000001", 0, dt.datetime(2020, 6, 6, 10, 0, i), 5) for i in range(2)]
    flat = tmp_path / "flat"
    flat.mkdir()
    for k, rows in enumerate((newer, older), start=1):
        staged = tmp_path / f"staged{k}"
        spark.createDataFrame(rows, ANSWER_LOG).coalesce(1).write.parquet(str(staged))
        target = flat / f"train_log_{k}.parquet"
        shutil.copy(next(staged.glob("part-*.parquet")), target)
        stamp = time.time() + 10 * k
        os.utime(target, (stamp, stamp))
    result = progress.stream_hourly_activity(spark, str(flat), str(tmp_path / "work"))
    hours = {r["hour_start"]: r["answers"] for r in result.collect()}
    assert hours == {dt.datetime(2020, 6, 20, 10): 3, dt.datetime(2020, 6, 6, 10): 2}


def write_parts(spark, folder, name, *batches):
    """Each batch of rows as a part file of the table ``name``; later batches are newer files."""
    for k, rows in enumerate(batches):
        staged = folder / f"staged-{name}-{k}-{time.time_ns()}"
        spark.createDataFrame(rows, ANSWER_LOG).coalesce(1).write.parquet(str(staged))
        (folder / "in" / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        target = folder / "in" / f"{name}.parquet" / f"part-{staged.name}.parquet"
        shutil.copy(next(staged.glob("part-*.parquet")), target)
        stamp = time.time() + 10 * k
        os.utime(target, (stamp, stamp))


def answer(row_id, user, when, code=1, item="A010001001"):
    """A made-up answer."""
    return (row_id, user, item, "A010000001", code, when, 5)


def test_no_row_is_too_late_for_progress_and_tags(spark, tmp_path):
    day = dt.datetime(2020, 6, 20, 10)
    late = day - dt.timedelta(days=40)
    repeated = answer(1, 1, day)
    write_parts(spark, tmp_path, "train_log", [repeated], [answer(2, 2, late, 0), answer(3, 1, day)], [repeated])
    write_parts(spark, tmp_path, "test_log", [answer(1, 3, day)])
    source = str(tmp_path / "in")
    users = {r["userID"]: (r["answered"], r["first_ts"]) for r in progress.stream_user_progress(spark, source).collect()}
    assert users == {1: (1, day), 2: (1, late), 3: (1, day)}
    assert [r["answered"] for r in progress.stream_tag_rates(spark, source).collect()] == [3]


def test_hourly_activity_counts_rows_exactly_fifteen_days_late(spark, tmp_path):
    day = dt.datetime(2020, 6, 20, 10)
    late = day - dt.timedelta(days=15)
    write_parts(spark, tmp_path, "train_log", [answer(1, 1, day)], [answer(2, 1, day)], [answer(3, 2, late)])
    write_parts(spark, tmp_path, "test_log", [answer(1, 3, day)])
    hours = {r["hour_start"]: r["answers"] for r in progress.stream_hourly_activity(spark, str(tmp_path / "in")).collect()}
    assert hours == {day: 2, late: 1}


def test_a_log_of_few_files_makes_no_rows_of_the_other_late(spark, tmp_path):
    first = dt.datetime(2020, 1, 1, 10)
    parts = [[answer(k, k, first + dt.timedelta(days=30 * k))] for k in range(12)]
    write_parts(spark, tmp_path, "train_log", *parts)
    write_parts(spark, tmp_path, "test_log", [answer(1, 99, first + dt.timedelta(days=360))])
    hours = progress.stream_hourly_activity(spark, str(tmp_path / "in")).collect()
    assert len(hours) == 13 and all(r["answers"] == 1 for r in hours)


@pytest.mark.parametrize("job", [progress.stream_tag_rates, progress.stream_user_progress, progress.stream_hourly_activity])
def test_many_small_files_share_a_micro_batch(spark, tmp_path, job):
    day = dt.datetime(2020, 6, 20, 10)
    write_parts(spark, tmp_path, "train_log", *[[answer(k, k, day)] for k in range(6)])
    write_parts(spark, tmp_path, "test_log", [answer(1, 9, day)])
    work = tmp_path / "work"
    assert job(spark, str(tmp_path / "in"), str(work)).count() > 0
    with_rows = [p for p in (work / "table").glob("_batch=*") if spark.read.parquet(str(p)).count()]
    assert len(with_rows) == 1


def test_newly_arrived_rows_are_merged(spark, tmp_path):
    day = dt.datetime(2020, 6, 20, 10)
    work, source = str(tmp_path / "work"), str(tmp_path / "in")
    write_parts(spark, tmp_path, "test_log", [answer(1, 9, day)])
    write_parts(spark, tmp_path, "train_log", [answer(i, i % 3, day + dt.timedelta(hours=i)) for i in range(10)])
    summary = incremental.upsert_user_summary(spark, source, work, n_batches=2)
    assert sum(r["attempts"] for r in summary.collect()) == 11
    write_parts(spark, tmp_path, "train_log", [answer(i, i % 5, day + dt.timedelta(hours=i)) for i in range(10, 25)])
    for _ in range(2):
        summary = incremental.upsert_user_summary(spark, source, work, n_batches=2)
        assert sum(r["attempts"] for r in summary.collect()) == 26


def test_a_batch_is_compared_with_stored_rows_of_its_own_days_only(spark, tmp_path):
    # Made-up answers for the test: the second batch repeats one of 2 June, and itself.
    june = [answer(k, 1, dt.datetime(2020, 6, 1 + k, 10)) for k in range(3)]
    again = [answer(10, 1, dt.datetime(2020, 6, 2, 10)), *(answer(k, 1, dt.datetime(2020, 6, 2, 11)) for k in (11, 12))]
    log = incremental.BatchLog(spark, str(tmp_path / "log"))
    first, second = (
        spark.createDataFrame(rows, ANSWER_LOG).selectExpr("*", "'train_log' AS file") for rows in (june, again)
    )
    assert {r["row_id"] for r in log.store_new(first, 0).collect()} == {0, 1, 2}
    assert [r["row_id"] for r in log.stored_beside(second, 1).collect()] == [1]
    assert [r["row_id"] for r in log.store_new(second, 1).collect()] == [11]
