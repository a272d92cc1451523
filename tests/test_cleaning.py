"""Validation, quarantine, de-duplication and late-row detection."""

from __future__ import annotations

import pytest
from oracle import assert_same, duck

from learnlog.operators import cleaning
from learnlog.plans import logs
from learnlog.plans.common import raw_logs

CASES = [
    ("ingest_answer_logs", logs.clean_rows, logs.INGEST_ANSWER_LOGS_SQL),
    ("labelled_rows", logs.labelled_rows, logs.LABELLED_ROWS_SQL),
    ("quarantined_rows", logs.quarantined_rows, logs.QUARANTINED_ROWS_SQL),
    ("late_rows", logs.late_rows, logs.LATE_ROWS_SQL),
    ("log_quality_report", logs.log_quality_report, logs.LOG_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, data, name, job, sql):
    d = request.getfixturevalue(data)
    assert assert_same(job(spark, d), d, sql) > 0


def test_clean_log_keys_are_unique(spark, odd):
    clean = logs.clean_rows(spark, odd)
    assert clean.count() == clean.select("row_id").distinct().count()


def test_ingest_writes_tables_and_rerun_is_identical(spark, odd, tmp_path):
    out = str(tmp_path / "ingest")
    first = sorted(logs.ingest_answer_logs(spark, odd, out).collect())
    second = sorted(logs.ingest_answer_logs(spark, odd, out).collect())
    assert first == second
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == duck(odd, logs.QUARANTINED_ROWS_SQL).shape[0]


def test_quality_report_covers_every_problem(spark, odd):
    report = {(r["file"], r["problem"]): r["rows"] for r in logs.log_quality_report(spark, odd).collect()}
    assert len(report) == 18
    raw = duck(
        odd,
        "SELECT 'train_log' AS f, count(*) - count(DISTINCT row_id) AS rep, count(*) FILTER "
        "(WHERE KnowledgeTag IS NULL) AS nt FROM train_log",
    )
    assert report[("train_log", "repeated_row")] == raw["rep"][0]
    assert report[("train_log", "null_tag")] == raw["nt"][0]
    late = duck(odd, logs.LATE_ROWS_SQL)
    assert report[("test_log", "late_row")] >= (late["file"] == "test_log").sum()


def test_invalid_rows_never_reach_clean_log(spark):
    # Made-up rows for the test: each breaks one rule except the first.
    rows = [
        (1, 7, "A010001001", "A010000001", 1, "2020-01-01 00:00:00", 5, "train_log"),
        (2, 7, " a010001002 ", "A010000001", 0, "2020-01-01 00:00:10", 5, "train_log"),
        (3, 7, "A01000100", "A010000001", 0, "2020-01-01 00:00:20", 5, "train_log"),
        (4, 7, "A010001004", "A020000001", 0, "2020-01-01 00:00:30", 5, "train_log"),
        (5, 7, "A010001005", "A010000001", -1, "2020-01-01 00:00:40", 5, "train_log"),
        (6, 7, "Ａ０１０００１００６", "A010000001", 1, "2020-01-01 00:00:50", 5, "train_log"),
        (7, 7, "A010001007", "A010000001", None, "2020-01-01 00:01:00", 5, "train_log"),
        (8, 7, "A010001001", "A010000001", 1, "2020-01-01 00:00:00", 5, "train_log"),
    ]
    from learnlog.operators import cleaning

    raw = spark.createDataFrame(
        rows,
        "row_id bigint, userID bigint, assessmentItemID string, testId string, answerCode int, "
        "ts string, KnowledgeTag int, file string",
    ).selectExpr("*", "to_timestamp_ntz(ts) AS Timestamp").drop("ts")
    clean = {r["row_id"]: r for r in cleaning.clean_log(raw).collect()}
    assert set(clean) == {1, 2}
    assert clean[2]["assessmentItemID"] == "A010001002"
    reasons = {r["row_id"]: r["reasons"] for r in cleaning.quarantined_rows(raw).collect()}
    assert reasons == {
        3: ["bad_item"],
        4: ["bad_test"],
        5: ["bad_answer"],
        6: ["bad_item"],
        7: ["null_answer"],
    }


def test_row_helpers(spark):
    from learnlog.operators.cleaning import fill_missing, rows_with_answer

    df = spark.createDataFrame([(1, -1, None), (2, 0, 3.0), (3, 1, None)], "row_id long, answerCode int, x double")
    assert [r["row_id"] for r in rows_with_answer(df, -1).collect()] == [1]
    filled = {r["row_id"]: r["x"] for r in fill_missing(df, ["x"], 0).collect()}
    assert filled == {1: 0.0, 2: 3.0, 3: 0.0}


def test_item_ids_lose_all_surrounding_white_space(spark):
    """Expected item ids are written out by hand; the rows are made up."""
    import datetime as dt

    from learnlog.operators import cleaning
    from learnlog.schema import ANSWER_LOG

    ids = ["\tA010001003", " a010001003\n", "A010001003\u3000", "A01000100\uff13", "A010001003x", "A010 001003"]
    rows = [(i, i, item, "A010000001", 1, dt.datetime(2020, 1, 1), 5) for i, item in enumerate(ids)]
    raw = spark.createDataFrame(rows, ANSWER_LOG).selectExpr("*", "'train_log' AS file")
    assert {r["row_id"]: r["assessmentItemID"] for r in cleaning.clean_log(raw).collect()} == dict.fromkeys(range(3), "A010001003")
    rejected = {r["row_id"]: (r["assessmentItemID"], r["reasons"]) for r in cleaning.rejected_rows(raw).collect()}
    assert rejected == {i: (ids[i], ["bad_item"]) for i in (3, 4, 5)}


def test_tasks_of_the_lateness_scan_grow_with_the_log(spark, tiny, monkeypatch):
    monkeypatch.setattr(cleaning, "ARRIVAL_ROWS_PER_TASK", 50)
    raw = raw_logs(spark, tiny)
    assert cleaning.arrival_lateness(raw).rdd.getNumPartitions() >= raw.count() // 50
