"""Profiles and summaries against their SQL statements, plus histogram examples."""

from __future__ import annotations

import pytest
from oracle import assert_same

from learnlog.operators.aggregates import exact_group_median, histogram
from learnlog.plans import profiles, summaries

PROFILE_JOBS = [
    ("rate_profile", profiles.rate_profile, profiles.RATE_PROFILE_SQL),
    ("segment_value_counts", profiles.segment_value_counts, profiles.SEGMENT_VALUE_COUNTS_SQL),
    ("class_histograms", profiles.class_histograms, profiles.CLASS_HISTOGRAMS_SQL),
    ("user_key_rate_histograms", profiles.user_key_rate_histograms, profiles.USER_KEY_RATE_HISTOGRAMS_SQL),
    ("rate_by_user_key", profiles.rate_by_user_key, profiles.RATE_BY_USER_KEY_SQL),
    ("tag_rate_trend", profiles.tag_rate_trend, profiles.TAG_RATE_TREND_SQL),
    ("weekly_rate_trend", profiles.weekly_rate_trend, profiles.WEEKLY_RATE_TREND_SQL),
    ("class_balance", profiles.class_balance, profiles.CLASS_BALANCE_SQL),
    ("calendar_parts", profiles.calendar_parts_job, profiles.CALENDAR_PARTS_SQL),
    ("item_id_parts", profiles.item_id_parts_job, profiles.ITEM_ID_PARTS_SQL),
]

SUMMARY_JOBS = [
    ("user_summary", summaries.user_summary, summaries.USER_SUMMARY_SQL),
    ("learner_tag_state", summaries.learner_tag_state, summaries.LEARNER_TAG_STATE_SQL),
    ("user_time_summary", summaries.user_time_summary, summaries.USER_TIME_SUMMARY_SQL),
    ("paper_usage", summaries.paper_usage, summaries.PAPER_USAGE_SQL),
    ("paper_composition", summaries.paper_composition, summaries.PAPER_COMPOSITION_SQL),
    ("paper_completion", summaries.paper_completion, summaries.PAPER_COMPLETION_SQL),
    ("answer_moments", summaries.answer_moments, summaries.ANSWER_MOMENTS_SQL),
    ("elapsed_by_outcome", summaries.elapsed_by_outcome, summaries.ELAPSED_BY_OUTCOME_SQL),
    ("paper_feature_table", summaries.paper_feature_table, summaries.PAPER_FEATURE_TABLE_SQL),
    ("tag_feature_table", summaries.tag_feature_table, summaries.TAG_FEATURE_TABLE_SQL),
    ("item_feature_table", summaries.item_feature_table, summaries.ITEM_FEATURE_TABLE_SQL),
    ("user_feature_table", summaries.user_feature_table, summaries.USER_FEATURE_TABLE_SQL),
    ("test_sitting_summary", summaries.test_sitting_summary, summaries.TEST_SITTING_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", PROFILE_JOBS + SUMMARY_JOBS, ids=[j[0] for j in PROFILE_JOBS + SUMMARY_JOBS])
def test_matches_sql(spark, sf001, name, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("name,job,sql", SUMMARY_JOBS[:6], ids=[j[0] for j in SUMMARY_JOBS[:6]])
def test_odd_rows(spark, odd, name, job, sql):
    assert assert_same(job(spark, odd), odd, sql) > 0


def test_histogram_example(spark):
    values = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("a", 2.0), ("a", 5.0)], "k string, v double")
    rows = sorted(histogram(values, ["k"], "v", 4).collect(), key=lambda r: r["bin"])
    assert [r["n"] for r in rows] == [2, 1, 0, 1]
    densities = [r["n"] / (r["total"] * (r["right_edge"] - r["left_edge"])) for r in rows]
    assert densities == pytest.approx([0.5, 0.25, 0.0, 0.25])


def test_histogram_constant_values_widen_range(spark):
    values = spark.createDataFrame([("a", 3.0), ("a", 3.0)], "k string, v double")
    rows = sorted(histogram(values, ["k"], "v", 2).collect(), key=lambda r: r["bin"])
    assert (rows[0]["left_edge"], rows[-1]["right_edge"]) == (2.5, 3.5)
    assert sum(r["n"] for r in rows) == 2


def test_exact_median_of_a_huge_group_is_exact(spark):
    # One group holds most rows, as a shared account would.
    data = [("big", float(i), i) for i in range(1001)] + [("small", 1.0, 2000), ("small", 4.0, 2001)]
    df = spark.createDataFrame(data, "g string, v double, id long").repartition(7)
    medians = {r["g"]: r["median"] for r in exact_group_median(df, ["g"], "v", "id").collect()}
    assert medians == {"big": 500.0, "small": 2.5}


def test_approximations_within_bounds(spark, sf001):
    from oracle import duck

    approx = {r["testId"]: r["learners_approx"] for r in summaries.approx_paper_learners(spark, sf001).collect()}
    exact = duck(sf001, summaries.PAPER_USAGE_SQL)
    for test_id, learners in zip(exact["testId"], exact["learners"]):
        bound = 2 if learners < 40 else 0.05 * learners
        assert abs(approx[test_id] - learners) <= bound
        assert approx[test_id] >= 1


def test_quantiles_within_rank_tolerance(spark, sf001):
    from oracle import duck

    got = {r["KnowledgeTag"]: r for r in summaries.approx_elapsed_quantiles(spark, sf001).collect()}
    values = duck(
        sf001,
        summaries.SEQUENCE_SQL + " SELECT KnowledgeTag, elapsed FROM seq "
        "WHERE elapsed IS NOT NULL AND KnowledgeTag IS NOT NULL",
    )
    for tag, group in values.groupby("KnowledgeTag"):
        ordered = sorted(group["elapsed"])
        n = len(ordered)
        row = got[int(tag)]
        assert row["timed"] == n
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")):
            v = row[col]
            ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
            assert ranks, (tag, col, v)
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_class_histogram_densities_integrate_to_one(spark, sf001):
    rows = profiles.class_histograms(spark, sf001).collect()
    totals = {}
    for r in rows:
        key = (r["column"], r["class"])
        totals[key] = totals.get(key, 0.0) + r["density"] * (r["right_edge"] - r["left_edge"])
    assert totals and all(abs(v - 1.0) < 1e-9 for v in totals.values())


@pytest.mark.parametrize(
    "job,sql",
    [
        (profiles.tag_mastery_curve, profiles.TAG_MASTERY_CURVE_SQL),
        (profiles.item_difficulty_drift, profiles.ITEM_DIFFICULTY_DRIFT_SQL),
    ],
    ids=["tag_mastery_curve", "item_difficulty_drift"],
)
def test_added_profiles(spark, odd, job, sql):
    assert assert_same(job(spark, odd), odd, sql) > 0
