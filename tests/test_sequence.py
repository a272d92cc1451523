"""Per-learner sequence features: SQL oracle, worked example, chunking invariance."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from oracle import assert_same

from learnlog.operators.sequence import user_sequence_features
from learnlog.plans import sequences

NAMES = [
    "gap_since_previous",
    "time_to_next",
    "elapsed_time",
    "user_prior_stats",
    "user_tag_prior_stats",
    "user_category_prior_stats",
    "user_paper_prior_stats",
    "past_answers",
    "future_answers",
    "rolling_elapsed",
    "user_prior_elapsed",
    "test_mean_solving_time",
    "category_running_stats",
]


@pytest.mark.parametrize("name", NAMES)
def test_chunked_matches_plain_windows(spark, sf001, name):
    """Learners and categories cut into ~300-row chunks give the plain-window answer."""
    job = getattr(sequences, name)
    sql = getattr(sequences, f"{name.upper()}_SQL")
    assert assert_same(job(spark, sf001, rows_per_chunk=300), sf001, sql) > 0


@pytest.mark.parametrize("name", ["gap_since_previous", "rolling_elapsed", "user_tag_prior_stats", "test_mean_solving_time"])
def test_split_learners_take_one_pass_over_the_log(spark, tiny, name):
    """Each of the two files is read once; summaries of split learners come from their own rows."""
    plan = getattr(sequences, name)(spark, tiny, rows_per_chunk=50)._jdf.queryExecution().optimizedPlan().toString()
    whole = [line for line in plan.splitlines() if "Relation [" in line and "assessmentItemID#" in line]
    assert len(whole) == 2


@pytest.mark.parametrize("name", ["user_prior_stats", "rolling_elapsed", "user_tag_prior_stats", "elapsed_time"])
def test_odd_rows(spark, odd, name):
    job = getattr(sequences, name)
    assert assert_same(job(spark, odd), odd, getattr(sequences, f"{name.upper()}_SQL")) > 0


def test_edge_rows(spark, odd):
    assert assert_same(sequences.test_edge_rows(spark, odd), odd, sequences.TEST_EDGE_ROWS_SQL) > 0


# The worked example: rows 0-9 from the train file, 10-13 from the test file.
EXAMPLE = [
    (0, 1, "A010001001", "A010000001", 1, "2020-03-02 09:00:00", 100),
    (1, 1, "A010001002", "A010000001", 0, "2020-03-02 09:00:10", 100),
    (2, 1, "A010001003", "A010000001", 1, "2020-03-02 09:00:40", 20),
    (3, 1, "A020002001", "A020000002", 1, "2020-03-08 23:59:50", 20),
    (4, 1, "A020002002", "A020000002", 0, "2020-03-09 00:00:30", 3),
    (5, 3, "A020002001", "A020000002", 0, "2020-04-01 10:00:00", 20),
    (6, 3, "A020002002", "A020000002", 1, "2020-04-01 10:00:20", 3),
    (7, 3, "A020002001", "A020000002", 1, "2020-04-01 11:00:20", 20),
    (8, 3, "A020002002", "A020000002", 1, "2020-04-01 11:00:30", 3),
    (9, 4, "A010001001", "A010000001", 1, "2020-05-05 12:00:00", 100),
    (10, 2, "A010001001", "A010000001", 0, "2020-12-31 08:00:00", 100),
    (11, 2, "A010001002", "A010000001", 1, "2020-12-31 08:00:00", 100),
    (12, 2, "A010001003", "A010000001", 1, "2020-12-31 08:00:12", 20),
    (13, 2, "A030003001", "A030000003", -1, "2020-12-31 09:00:00", 7),
]

# row_id: raw_elapsed, elapsed, rolling3_time, beforecount, beforecorrect, lag2, lag1, lead1, lead2
EXPECTED = {
    0: (10, 10, 10, 0, 0, 0, 0, 0, 1),
    1: (30, 30, 20, 1, 1, 0, 1, 1, 1),
    2: (572350, 20, 20, 2, 1, 1, 0, 1, 0),
    3: (40, 40, 30, 3, 2, 0, 1, 0, 0),
    4: (0, 40, 33.3333, 4, 3, 1, 1, 0, 0),
    5: (20, 20, 20, 0, 0, 0, 0, 1, 1),
    6: (3600, 3600, 1810, 1, 0, 0, 0, 1, 1),
    7: (10, 10, 1210, 2, 1, 0, 1, 1, 0),
    8: (0, 1210, 1606.6667, 3, 2, 1, 1, 0, 0),
    9: (0, None, None, 0, 0, 0, 0, 0, 0),
    10: (0, 0, 0, 0, 0, 0, 0, 1, 1),
    11: (12, 12, 6, 1, 0, 0, 0, 1, 0),
    12: (3588, 6, 6, 2, 1, 0, 1, 0, 0),
    13: (0, None, 0, 3, 2, 1, 1, 0, 0),
}

SCHEMA = (
    "row_id bigint, userID bigint, assessmentItemID string, testId string, answerCode int, "
    "ts string, KnowledgeTag int"
)


def _log(spark, rows):
    return (
        spark.createDataFrame(rows, SCHEMA)
        .selectExpr("*", "to_timestamp_ntz(ts) AS Timestamp", "row_id >= 10 AS is_test")
        .drop("ts")
    )


@pytest.mark.parametrize("rows_per_chunk", [1_000_000, 2])
def test_worked_example(spark, rows_per_chunk):
    feats = user_sequence_features(_log(spark, EXAMPLE), rows_per_chunk=rows_per_chunk)
    got = {r["row_id"]: r for r in feats.collect()}
    cols = [
        "raw_elapsed", "elapsed", "rolling3_time", "user_beforecount", "user_beforecorrect",
        "user_correct_lag2", "user_correct_lag1", "user_correct_lead1", "user_correct_lead2",
    ]
    for row_id, want in EXPECTED.items():
        have = tuple(got[row_id][c] for c in cols)
        for c, h, w in zip(cols, have, want):
            if w is None:
                assert h is None, (row_id, c, h)
            else:
                assert h == pytest.approx(w, abs=1e-4), (row_id, c, h, w)
    # An unseen tag on a one-row test: no earlier rows with that tag.
    assert got[13]["user_KnowledgeTag_beforecount"] == 0
    assert got[13]["user_KnowledgeTag_beforeanswerrate"] == 0.0


_FEATURES = [
    "user_beforecount", "user_beforecorrect", "user_beforeanswerrate", "gap", "raw_elapsed", "elapsed",
    "rolling3_time", "user_prior_elapsed", "user_correct_lag1", "user_correct_lag2", "user_correct_lead1",
    "user_correct_lead2", "user_KnowledgeTag_beforecount", "user_first3_beforecorrect",
]


@st.composite
def logs(draw):
    n = draw(st.integers(min_value=1, max_value=40))
    rows = []
    for i in range(n):
        user = draw(st.sampled_from([1, 2, 3]))
        second = draw(st.integers(min_value=0, max_value=30)) * 60
        test = draw(st.sampled_from([1, 2]))
        question = draw(st.integers(min_value=1, max_value=3))
        answer = draw(st.sampled_from([0, 1, 1, -1]))
        tag = draw(st.one_of(st.none(), st.sampled_from([10, 20])))
        ts = (dt.datetime(2020, 1, 1) + dt.timedelta(seconds=second)).strftime("%Y-%m-%d %H:%M:%S")
        rows.append((i, user, f"A0{test}0{test:03d}{question:03d}", f"A0{test}0000{test:03d}", answer, ts, tag))
    return rows


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=logs())
def test_chunking_never_changes_results(spark, rows):
    """Cutting learners into chunks of 3 rows gives the same features as whole learners."""
    log = _log(spark, rows)
    whole = {r["row_id"]: r for r in user_sequence_features(log).collect()}
    cut = {r["row_id"]: r for r in user_sequence_features(log, rows_per_chunk=3).collect()}
    assert whole.keys() == cut.keys()
    for k in whole:
        for c in _FEATURES:
            a, b = whole[k][c], cut[k][c]
            assert (a is None and b is None) or a == pytest.approx(b), (k, c, a, b)


def test_prior_features_ignore_own_and_later_answers(spark):
    """Flipping the answers of a learner's last two rows leaves every prior feature unchanged."""
    flipped = [
        (r[0], r[1], r[2], r[3], (1 - r[4]) if r[0] in (3, 4) else r[4], r[5], r[6]) for r in EXAMPLE
    ]
    cols = ["user_beforecount", "user_beforecorrect", "user_beforeanswerrate", "user_correct_lag1",
            "user_correct_lag2", "user_KnowledgeTag_beforecorrect", "gap"]
    before = {r["row_id"]: [r[c] for c in cols] for r in user_sequence_features(_log(spark, EXAMPLE)).collect()}
    after = {r["row_id"]: [r[c] for c in cols] for r in user_sequence_features(_log(spark, flipped)).collect()}
    for row_id in (0, 1, 2, 3):
        assert before[row_id] == after[row_id]
    # Row 4 follows row 3, so its previous answer reflects the flip.
    assert after[4][3] == 1 - before[4][3]


@pytest.mark.parametrize("rows_per_chunk", [1_000_000, 50])
def test_sittings(spark, odd, rows_per_chunk):
    got = sequences.test_sittings(spark, odd, rows_per_chunk=rows_per_chunk)
    assert assert_same(got, odd, sequences.TEST_SITTINGS_SQL) > 0


def test_sittings_shuffle_the_log_once(spark, odd):
    plan = sequences.test_sittings(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_group_edge_rows_match_edge_job(spark, odd):
    from learnlog.operators.sequence import group_edge_rows
    from learnlog.plans.common import load_clean_log

    clean = load_clean_log(spark, odd)
    edges = {(r["userID"], r["testId"], r["edge"]): r["row_id"] for r in sequences.test_edge_rows(spark, odd).collect()}
    first = group_edge_rows(clean, ["userID", "testId"], n=1).collect()
    last = group_edge_rows(clean, ["userID", "testId"], n=1, last=True).collect()
    assert {(r["userID"], r["testId"]): r["row_id"] for r in first} == {
        (u, t): rid for (u, t, e), rid in edges.items() if e == "first"
    }
    assert {(r["userID"], r["testId"]): r["row_id"] for r in last} == {
        (u, t): rid for (u, t, e), rid in edges.items() if e == "last"
    }
    two = group_edge_rows(clean, ["userID", "testId"], n=2)
    assert two.groupBy("userID", "testId").count().where("count > 2").count() == 0


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_runs_for_sequence_models(spark, request, data):
    d = request.getfixturevalue(data)
    runs = sequences.learner_sequences(spark, d, rows_per_chunk=300)
    assert assert_same(runs, d, sequences.LEARNER_SEQUENCES_SQL) > 0
