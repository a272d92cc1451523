"""Versions of the stored knowledge state: results, restarts and what a delivery writes."""

from __future__ import annotations

import pytest
from oracle import assert_same, rows

from learnlog.plans.summaries import LEARNER_TAG_STATE_SQL
from learnlog.sources.tables import read_answer_logs
from learnlog.streaming import tag_state
from learnlog.streaming.incremental import BatchLog


@pytest.mark.parametrize("data", ["tiny", "odd"])
def test_every_version_equals_the_batch_result(spark, request, data, tmp_path):
    d, work = request.getfixturevalue(data), str(tmp_path / "state")
    assert assert_same(tag_state.versioned_tag_state(spark, d, work), d, tag_state.VERSIONED_TAG_STATE_SQL) > 0
    assert assert_same(tag_state.tag_state_at(spark, work, 10), d, LEARNER_TAG_STATE_SQL) > 0


def test_a_stopped_run_goes_on_with_the_same_versions(spark, odd, tmp_path):
    work = str(tmp_path / "state")
    raw, log = read_answer_logs(spark, odd), BatchLog(spark, work)
    deliveries = tag_state.plan_deliveries(raw)
    for delivery in deliveries[:2]:
        tag_state.add_delivery(log, raw, delivery)
    third = rows(tag_state.tag_state_at(spark, work, 2).toPandas())
    # The third delivery stores its rows, but stops before its states.
    log.new_clean_rows(raw, deliveries[2])
    assert assert_same(tag_state.versioned_tag_state(spark, odd, work), odd, tag_state.VERSIONED_TAG_STATE_SQL) > 0
    assert rows(tag_state.tag_state_at(spark, work, 2).toPandas()) == third
