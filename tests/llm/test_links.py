"""Address rules and tool calls on small tables made up for the tests."""

from __future__ import annotations

import json

from learnlog.llm import tool_calls, url_filter
from learnlog.llm.components import connected_components


def test_listed_rules_and_learned_ones(spark):
    rules = [url_filter.UrlRule("block", "net", "/"), url_filter.UrlRule("allow", "a.net", "/en/")]
    rows = ["http://x.A.net/en/1?q#f", "http://a.net/de/", "https://xa.net/en/", "net/", None, "://a.net", "http://b.org/de/9", "x://y://z/"]
    rows += ["http://s.net/de/1"] * 5 + ["http://a.net/en/2"] * 5
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules, support=0.2, confidence=0.9).collect()}
    assert len(found) == len(rows)
    judged = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in (found[i] for i in range(8))]
    assert judged == [
        ("x.a.net", "/en/1", "a.net/en/", "allow"),
        ("a.net", "/de/", "net/", "block"),
        ("xa.net", "/en/", "net/", "block"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("a.net", "", None, found[5]["verdict"]),
        ("b.org", "/de/9", None, "block"),
        ("y:", "//z/", None, "allow"),
    ]
    assert found[6]["learned"] == ["path:de"]


def test_calls_are_linked_ordered_and_checked(spark):
    calls = [
        (1, "c", 3, "find", '{"n": 1.5, "q": "x", "a": {"z": 1, "b": 2}}', "b"),
        (1, "b", 2, "find", '{"q": 7}', "a"),
        (1, "a", 9, "find", '{"q": "x"}', "none"),
        (1, "a", 10, "find", "repeated", None),
        (1, "u", 1, "other", "{}", "v"),
        (1, "v", 1, "find", "[1]", "u"),
        (2, "a", 1, "find", None, "a"),
        (None, "a", 1, "find", "{}", None),
    ]
    results = [(1, "a", "first"), (1, "a", "second"), (3, "a", "no call")]
    parameters = [("find", "q", "string", True), ("find", "n", "number", False)]
    linked = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn long, tool string, arguments string, after string"),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"),
        spark.createDataFrame(parameters, "tool string, name string, type string, required boolean"),
    ).collect()
    assert [(r["conv_id"], r["call_id"], r["depth"]) for r in linked] == [
        (1, "a", 0), (1, "b", 1), (1, "c", 2), (1, "u", None), (1, "v", None), (2, "a", None)
    ]
    no_object = ["arguments are not a JSON object"]
    assert [r["errors"] for r in linked] == [[], ["type: q"], ["unknown: a"], ["unknown tool"], no_object, no_object]
    assert linked[0]["message"] == '{"arguments":{"q":"x"},"id":"a","name":"find","result":"first"}'
    assert '"arguments":{"a":{"b":2,"z":1},"n":1.5,"q":"x"}' in linked[2]["message"]
    assert json.loads(linked[1]["message"])["result"] is None


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (5, 4)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r["node"], r["component"]) for r in found} == {(i, 0) for i in range(61)} | {(i, 100) for i in range(100, 140)}
    assert len(found) == 101
