"""Physical plans: no Python in the hot path, no single-task windows, pruned scans."""

from __future__ import annotations

import contextlib
import io

from learnlog.plans import ensemble, logs, sequences


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_sequence_windows_are_partitioned(spark, sf001):
    plan = _plan(sequences.user_prior_stats(spark, sf001))
    assert "Window" in plan
    assert "SinglePartition" not in plan
    assert "hashpartitioning(userID" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(ensemble.holdout_accuracy_by_model(spark, sf001))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas
    for line in schemas:
        assert "row_id" not in line


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(logs.labelled_rows(spark, sf001))
    filters = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert filters
    for line in filters:
        assert "IsNotNull(Timestamp)" in line and "In(answerCode, [0,1])" in line
