"""Link tool calls with their results, check their arguments and write them as canonical JSON.

Calls and results arrive as separate messages in any order.  They are joined
by conversation and call id.  A call may wait for another one; its depth is
the number of calls it waits for in a row, so that sorting by depth puts every
call after those it needs.  Depths come from pointer jumping: each round
doubles the distance a call looks ahead, and a chain of a thousand calls takes
ten rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlog.llm.storage import stored

KEY = ["conv_id", "call_id"]


def _depths(calls: DataFrame) -> DataFrame:
    """``KEY`` and ``depth``, NULL for calls that wait for themselves in the end."""
    known = calls.select("conv_id", F.col("call_id").alias("up"))
    state = stored(
        calls.select(*KEY, F.col("after").alias("up"))
        .join(known.withColumn("_known", F.lit(True)), ["conv_id", "up"], "left")
        .select(*KEY, F.when(F.col("_known"), F.col("up")).alias("up"))
        .withColumn("depth", F.col("up").isNotNull().cast("long")),
        "call-depths",
    )
    waiting, before = state.where("up is not null").count(), None
    # A round in which no call arrives leaves only circles.
    while waiting and waiting != before:
        ahead = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("_up"), F.col("depth").alias("_depth"))
        state = stored(
            state.join(ahead, ["conv_id", "up"], "left").select(
                *KEY, F.col("_up").alias("up"), (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth")
            ),
            "call-depths",
        )
        before, waiting = waiting, state.where("up is not null").count()
    return state.select(*KEY, F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def _json_type(value: Column) -> Column:
    """Name of a JSON value's type."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "BIGINT", "integer")
        .when(kind.startswith("DECIMAL") | (kind == "DOUBLE"), "number")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind == "VOID", "null")
        .otherwise(F.lower(kind))
    )


def argument_errors(given: Column, schema: Column) -> Column:
    """What is wrong with arguments (a map of variants), in alphabetical order; empty if nothing is."""
    missing = F.filter(F.map_entries(schema), lambda p: p["value"]["required"] & ~F.map_contains_key(given, p["key"]))
    unknown = F.filter(F.map_keys(given), lambda name: ~F.map_contains_key(schema, name))

    def mistyped(p: Column) -> Column:
        wanted, found = F.try_element_at(schema, p["key"])["type"], _json_type(p["value"])
        return F.coalesce((wanted != found) & ~((wanted == "number") & (found == "integer")), F.lit(False))

    found = F.concat(
        F.transform(missing, lambda p: F.concat(F.lit("missing: "), p["key"])),
        F.transform(F.filter(F.map_entries(given), mistyped), lambda p: F.concat(F.lit("type: "), p["key"])),
        F.transform(unknown, lambda name: F.concat(F.lit("unknown: "), name)),
    )
    return (
        F.when(schema.isNull(), F.array(F.lit("unknown tool")))
        .when(given.isNull(), F.array(F.lit("arguments are not a JSON object")))
        .otherwise(F.array_sort(found))
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per call, in an order in which no call precedes one it waits for.

    ``calls``: ``conv_id, call_id, turn, tool, arguments`` (JSON text) and
    ``after``, the id of the call to wait for, or NULL.  ``results``:
    ``conv_id, call_id, content``.  ``parameters``: ``tool, name, type,
    required`` with JSON's type names.  Returns ``conv_id, call_id, turn,
    depth, errors, answered, message``; ``message`` is JSON without spaces and
    with all keys sorted.

    Of calls that repeat an id in a conversation the first turn counts, of
    repeated results the smallest content.  Rows without ``conv_id`` or
    ``call_id`` and results without a call are left out.  Waiting for a call
    that does not exist is no waiting; calls that wait for each other in a
    circle have no depth, and come last.
    """
    named = "conv_id is not null and call_id is not null"
    first = F.min(F.struct("turn", "tool", "arguments", "after")).alias("c")
    calls = stored(calls.where(named).groupBy(*KEY).agg(first).select(*KEY, "c.*"), "calls")
    answers = results.where(named).groupBy(*KEY).agg(F.min("content").alias("result"), F.lit(True).alias("answered"))
    schemas = parameters.groupBy("tool").agg(
        F.map_from_entries(F.collect_list(F.struct("name", F.struct("type", "required")))).alias("schema")
    )
    parsed = F.try_parse_json("arguments")
    linked = (
        calls.join(_depths(calls), KEY)
        .join(answers, KEY, "left")
        .join(schemas, "tool", "left")
        .withColumn("parsed", parsed)
        .withColumn("given", F.try_variant_get("parsed", "$", "map<string,variant>"))
    )
    message = F.to_json(
        F.struct(
            F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"), "result"
        ),
        {"ignoreNullFields": "false"},
    )
    return linked.select(
        *KEY,
        "turn",
        "depth",
        argument_errors(F.col("given"), F.col("schema")).alias("errors"),
        F.coalesce("answered", F.lit(False)).alias("answered"),
        message.alias("message"),
    ).orderBy("conv_id", F.col("depth").asc_nulls_last(), "turn", "call_id")
