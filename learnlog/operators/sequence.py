"""Per-learner sequence features, computed with chunked scans.

A learner's rows are ordered by (Timestamp, row_id).  The features are:

- ``user_beforecount``, ``user_beforecorrect``, ``user_beforeanswerrate``:
  attempts, correct answers and correct rate over the learner's strictly
  earlier rows (a -1 row is an attempt that is not correct; the rate is 0
  with no earlier row).
- ``user_<K>_beforecount/correct/answerrate`` for each key K: the same within
  rows sharing K (NULL when K is NULL).
- ``gap``: seconds since the learner's previous row (0 on the first).
- ``raw_elapsed``: seconds until the learner's next row, whatever its test
  (0 on the last).
- ``elapsed``: raw_elapsed, except on the last row of each (learner, test)
  group, which gets the mean raw_elapsed of the group's other rows (NULL for
  a one-row group).  Retakes stay in one group, pauses included.
- ``user_correct_lag1/lag2/lead1/lead2``: the answer one or two rows
  earlier or later; a missing row or -1 gives 0.
- ``rolling3_time``: on the first two rows the mean of the non-NULL elapsed so
  far; from the third row the mean elapsed of the row and the two before when
  all three are non-NULL, else 0.
- ``user_prior_elapsed``: sum of non-NULL elapsed over earlier rows (0 if none).

How it runs: one learner (a shared kiosk account) can hold a large share of
all rows, so a window partitioned by learner would put that share in one
task.  Instead :func:`learnlog.operators.scan.time_chunks` cuts learners with
more than ``rows_per_chunk`` rows into time chunks.  Every window runs inside
``(userID, _chunk)`` (optionally refined by a key), and three small per-chunk
summaries of the hot learners carry what crosses a chunk boundary: counts of
earlier chunks, the last rows before a chunk, the first rows after it, the
per-key counts and the (learner, test) groups whose last row the chunk holds.
The summaries are joined back on ``(userID, _chunk)``, which is how the large
side is already partitioned, so the whole feature set costs one shuffle of
the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlog.functions.columns import correct, item_id_parts, safe_ratio, seconds_between
from learnlog.operators.joins import materialize
from learnlog.operators.scan import CHUNK, DEFAULT_ROWS_PER_CHUNK, HOT, is_chunked, prefix_aggregates, time_chunks
from learnlog.schema import ANSWER, ROW_ID, TAG, TEST, TS, USER

PRIOR_KEYS = ("first3", "mid3", TAG)


def _empty(element: str) -> Column:
    return F.array().cast(f"array<{element}>")


def _local_window(*extra: str) -> Window:
    # _hot is constant per learner; keeping it in the partition key lets a
    # filter on it reach below the windows.
    return Window.partitionBy(USER, CHUNK, HOT, *extra).orderBy(TS, ROW_ID)


def _prior(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, -1)


def _edge_rows(df: DataFrame, fields: dict[str, Column], n: int = 2) -> DataFrame:
    """Per (userID, _chunk): arrays of the first and last ``n`` rows' fields, in order."""
    w = _local_window()
    w_desc = Window.partitionBy(USER, CHUNK, HOT).orderBy(F.col(TS).desc(), F.col(ROW_ID).desc())
    row = F.struct(*[v.alias(k) for k, v in fields.items()])
    ranked = df.withColumns(
        {"_rn": F.row_number().over(w), "_rd": F.row_number().over(w_desc), "_row": row}
    )

    def keyed(order: Column) -> Column:
        return F.struct(order.alias("o"), F.col("_row").alias("r"))

    return ranked.groupBy(USER, CHUNK).agg(
        F.transform(
            F.array_sort(F.collect_list(F.when(F.col("_rn") <= n, keyed(F.col("_rn"))))), lambda x: x["r"]
        ).alias("_head"),
        F.transform(
            F.array_sort(F.collect_list(F.when(F.col("_rd") <= n, keyed(-F.col("_rd"))))), lambda x: x["r"]
        ).alias("_tail"),
    )


def _neighbours(n_chunks_back: int = 2) -> dict[str, Column]:
    """Over the per-chunk table: rows just before and just after each chunk."""
    ws = Window.partitionBy(USER).orderBy(CHUNK)
    before = F.concat(*[F.coalesce(F.lag("_tail", k).over(ws), F.col("_empty")) for k in range(n_chunks_back, 0, -1)])
    after = F.concat(*[F.coalesce(F.lead("_head", k).over(ws), F.col("_empty")) for k in range(1, n_chunks_back + 1)])
    return {"_before": before, "_after": after}


def _lagged(local: Column, k: int, rn: Column, before: Column, field: str) -> Column:
    """Value k rows earlier in the learner's order, reaching into earlier chunks."""
    return F.when(rn > k, local).otherwise(F.try_element_at(before, (-(F.lit(k) - rn + 1)).cast("int"))[field])


def _led(local: Column, k: int, rn: Column, size: Column, after: Column, field: str) -> Column:
    """Value k rows later in the learner's order, reaching into later chunks."""
    return F.when(rn + k <= size, local).otherwise(F.try_element_at(after, (rn + k - size).cast("int"))[field])


def _key_offsets(hot: DataFrame, key: str) -> DataFrame:
    """Per hot (userID, _chunk): map key -> (count, correct) of the learner's earlier chunks."""
    per = (
        hot.where(F.col(key).isNotNull())
        .groupBy(USER, CHUNK, key)
        .agg(F.count(F.lit(1)).alias("_c"), F.sum(correct()).alias("_k"))
    )
    w = Window.partitionBy(USER, key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    prior = per.select(
        USER,
        CHUNK,
        key,
        F.coalesce(F.sum("_c").over(w), F.lit(0)).alias("_c"),
        F.coalesce(F.sum("_k").over(w), F.lit(0)).alias("_k"),
    ).where(F.col("_c") > 0)
    return prior.groupBy(USER, CHUNK).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(key), F.struct("_c", "_k")))).alias(f"_off_{key}")
    )


def _stage_counts(base: DataFrame, hot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prior counts, neighbouring answers and timestamps (no dependency on elapsed).

    Here and in the later stages ``hot`` has the rows of split learners.
    """
    wl = _local_window()
    ok = correct()
    local = base.withColumns(
        {
            "_lrn": F.row_number().over(wl),
            "_lsize": F.count(F.lit(1)).over(Window.partitionBy(USER, CHUNK, HOT)),
            "_lcorrect": F.coalesce(F.sum(ok).over(_prior(wl)), F.lit(0)),
            "_lag_ts": F.lag(TS, 1).over(wl),
            "_lead_ts": F.lead(TS, 1).over(wl),
            "_lag1": F.lag(ANSWER, 1).over(wl),
            "_lag2": F.lag(ANSWER, 2).over(wl),
            "_lead1": F.lead(ANSWER, 1).over(wl),
            "_lead2": F.lead(ANSWER, 2).over(wl),
        }
    )
    for key in keys:
        wk = _local_window(key)
        local = local.withColumns(
            {
                f"_lk_c_{key}": F.row_number().over(wk) - 1,
                f"_lk_k_{key}": F.coalesce(F.sum(ok).over(_prior(wk)), F.lit(0)),
            }
        )

    totals = hot.groupBy(USER, CHUNK).agg(F.count(F.lit(1)).alias("_c"), F.sum(ok).alias("_k"))
    edges = _edge_rows(hot, {"ts": F.col(TS), "ans": F.col(ANSWER)})
    ws = Window.partitionBy(USER).orderBy(CHUNK)
    prior_w = ws.rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        totals.join(edges, [USER, CHUNK])
        .withColumn("_empty", _empty("struct<ts:timestamp_ntz,ans:int>"))
        .select(
            USER,
            CHUNK,
            F.coalesce(F.sum("_c").over(prior_w), F.lit(0)).alias("_off_c"),
            F.coalesce(F.sum("_k").over(prior_w), F.lit(0)).alias("_off_k"),
            *[v.alias(k) for k, v in _neighbours().items()],
        )
    )
    for key in keys:
        summary = summary.join(_key_offsets(hot, key), [USER, CHUNK], "left")
    joined = local.join(summary, [USER, CHUNK], "left")

    rn, size = F.col("_lrn"), F.col("_lsize")
    before, after = F.col("_before"), F.col("_after")
    seq_n = rn + F.coalesce(F.col("_off_c"), F.lit(0))
    before_correct = F.col("_lcorrect") + F.coalesce(F.col("_off_k"), F.lit(0))
    prev_ts = _lagged(F.col("_lag_ts"), 1, rn, before, "ts")
    next_ts = _led(F.col("_lead_ts"), 1, rn, size, after, "ts")

    def zero_one(x: Column) -> Column:
        return F.greatest(F.coalesce(x, F.lit(0)), F.lit(0))

    cols = {
        "_seq_n": seq_n,
        "user_beforecount": (seq_n - 1).cast("long"),
        "user_beforecorrect": before_correct.cast("long"),
        "user_beforeanswerrate": safe_ratio(before_correct, seq_n - 1),
        "gap": F.coalesce(seconds_between(prev_ts, F.col(TS)), F.lit(0.0)),
        "raw_elapsed": F.coalesce(seconds_between(F.col(TS), next_ts), F.lit(0.0)),
        "user_correct_lag1": zero_one(_lagged(F.col("_lag1"), 1, rn, before, "ans")).cast("int"),
        "user_correct_lag2": zero_one(_lagged(F.col("_lag2"), 2, rn, before, "ans")).cast("int"),
        "user_correct_lead1": zero_one(_led(F.col("_lead1"), 1, rn, size, after, "ans")).cast("int"),
        "user_correct_lead2": zero_one(_led(F.col("_lead2"), 2, rn, size, after, "ans")).cast("int"),
    }
    for key in keys:
        off = F.element_at(F.col(f"_off_{key}"), F.col(key))
        cnt = F.col(f"_lk_c_{key}") + F.coalesce(off["_c"], F.lit(0))
        cor = F.col(f"_lk_k_{key}") + F.coalesce(off["_k"], F.lit(0))
        present = F.col(key).isNotNull()
        cols[f"user_{key}_beforecount"] = F.when(present, cnt).cast("long")
        cols[f"user_{key}_beforecorrect"] = F.when(present, cor).cast("long")
        cols[f"user_{key}_beforeanswerrate"] = F.when(present, safe_ratio(cor, cnt))
    helpers = [c for c in joined.columns if c.startswith("_") and c not in (CHUNK, HOT)]
    return joined.withColumns(cols).drop(*[c for c in helpers if c != "_seq_n"])


def _stage_elapsed(df: DataFrame, hot: DataFrame) -> DataFrame:
    """elapsed: raw_elapsed with each (learner, test) group's last row imputed."""
    wg = Window.partitionBy(USER, CHUNK, HOT, TEST)
    order_key = F.struct(F.col(TS), F.col(ROW_ID))
    local = df.withColumns(
        {
            "_g_n": F.count(F.lit(1)).over(wg),
            "_g_sum": F.sum("raw_elapsed").over(wg),
            "_g_last": F.max(order_key).over(wg) == order_key,
        }
    )
    last = F.max(F.struct(F.col(TS), F.col(ROW_ID), F.col("raw_elapsed").alias("raw"), F.col(CHUNK).alias("c")))
    groups = (
        hot.groupBy(USER, TEST)
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("raw_elapsed").alias("_s"), last.alias("_last"))
        .select(
            USER,
            F.col("_last.c").alias(CHUNK),
            TEST,
            F.col(f"_last.{ROW_ID}").alias("_last_id"),
            F.try_divide(F.col("_s") - F.col("_last.raw"), F.col("_n") - 1).alias("_mean"),
        )
    )
    imputed = groups.groupBy(USER, CHUNK).agg(
        F.map_from_entries(F.collect_list(F.struct(TEST, F.struct("_last_id", "_mean")))).alias("_imp")
    )
    joined = local.join(imputed, [USER, CHUNK], "left")
    hot_entry = F.element_at(F.col("_imp"), F.col(TEST))
    local_mean = F.try_divide(F.col("_g_sum") - F.col("raw_elapsed"), F.col("_g_n") - 1)
    elapsed = (
        F.when(F.col(HOT) & (hot_entry["_last_id"] == F.col(ROW_ID)), hot_entry["_mean"])
        .when(F.col(HOT), F.col("raw_elapsed"))
        .when(F.col("_g_last"), local_mean)
        .otherwise(F.col("raw_elapsed"))
    )
    return joined.withColumn("elapsed", elapsed).drop("_g_n", "_g_sum", "_g_last", "_imp")


def _stage_rolling(df: DataFrame, hot: DataFrame) -> DataFrame:
    """rolling3_time and user_prior_elapsed from elapsed."""
    wl = _local_window()
    local = df.withColumns(
        {
            "_lrn": F.row_number().over(wl),
            "_le1": F.lag("elapsed", 1).over(wl),
            "_le2": F.lag("elapsed", 2).over(wl),
            "_lsum": F.sum("elapsed").over(_prior(wl)),
        }
    )
    totals = hot.groupBy(USER, CHUNK).agg(F.sum("elapsed").alias("_s"))
    edges = _edge_rows(hot, {"e": F.col("elapsed")})
    ws = Window.partitionBy(USER).orderBy(CHUNK)
    summary = (
        totals.join(edges, [USER, CHUNK])
        .withColumn("_empty", _empty("struct<e:double>"))
        .select(
            USER,
            CHUNK,
            F.sum("_s").over(ws.rowsBetween(Window.unboundedPreceding, -1)).alias("_off_e"),
            _neighbours()["_before"].alias("_before"),
        )
    )
    joined = local.join(summary, [USER, CHUNK], "left")
    rn, before = F.col("_lrn"), F.col("_before")
    e0 = F.col("elapsed")
    e1 = _lagged(F.col("_le1"), 1, rn, before, "e")
    e2 = _lagged(F.col("_le2"), 2, rn, before, "e")
    n = F.col("_seq_n")
    nonnull2 = F.when(e0.isNotNull(), 1).otherwise(0) + F.when(e1.isNotNull(), 1).otherwise(0)
    rolling = (
        F.when(n == 1, e0)
        .when(n == 2, F.try_divide(F.coalesce(e0, F.lit(0.0)) + F.coalesce(e1, F.lit(0.0)), nonnull2))
        .when(e0.isNotNull() & e1.isNotNull() & e2.isNotNull(), (e0 + e1 + e2) / 3.0)
        .otherwise(F.lit(0.0))
    )
    prior = F.coalesce(F.col("_lsum"), F.lit(0.0)) + F.coalesce(F.col("_off_e"), F.lit(0.0))
    return joined.withColumns({"rolling3_time": rolling, "user_prior_elapsed": prior}).drop(
        "_lrn", "_le1", "_le2", "_lsum", "_off_e", "_before"
    )


def chunked_sequence_features(chunked: DataFrame, keys: Sequence[str] = PRIOR_KEYS, elapsed: bool = True) -> DataFrame:
    """The features of :func:`user_sequence_features` on a log already cut by
    :func:`learnlog.operators.scan.time_chunks` over learners; ``_chunk`` and
    ``_hot`` are kept for later steps that share the partitioning.

    The rows of split learners are written once, and again with each stage's
    result, so that no summary of them goes through the whole log anew.
    """
    split = is_chunked(chunked)
    needed = dict.fromkeys([USER, CHUNK, HOT, TS, ROW_ID, ANSWER, TEST, *keys])
    hot = materialize(chunked.where(F.col(HOT)).select(*needed)) if split else chunked.limit(0)
    out = _stage_counts(chunked, hot, keys)
    if elapsed:
        hot = materialize(_stage_counts(hot, hot, ())) if split else out.limit(0)
        out = _stage_elapsed(out, hot)
        hot = materialize(_stage_elapsed(hot, hot)) if split else out.limit(0)
        out = _stage_rolling(out, hot)
    return out.drop("_seq_n")


def user_sequence_features(
    clean: DataFrame,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    keys: Sequence[str] = PRIOR_KEYS,
    elapsed: bool = True,
) -> DataFrame:
    """Add every per-learner sequence feature (see the module docstring) to ``clean``.

    ``clean`` needs row_id, userID, testId, answerCode, Timestamp and the
    ``keys`` columns (first3 and mid3 are derived from the item id when
    missing).  One output row per input row.  With ``elapsed=False`` the
    elapsed, rolling3_time and user_prior_elapsed stages are skipped.  A log
    that has ``_chunk`` and ``_hot`` already, as
    :func:`learnlog.operators.cleaning.clean_log_by_learner` returns it, keeps them.
    """
    base = clean
    if "first3" not in base.columns or "mid3" not in base.columns:
        base = item_id_parts(base)
    if CHUNK not in base.columns:
        base = time_chunks(base, [USER], TS, rows_per_chunk)
    return chunked_sequence_features(base, keys, elapsed).drop(CHUNK, HOT)


def category_running_stats(
    df: DataFrame, key: str = "first3", rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK
) -> DataFrame:
    """Running totals of all learners' earlier rows sharing ``key``.

    Rows of a key are ordered by (Timestamp, row_id).  Adds cat_beforecount
    (all rows, -1 included), cat_beforecorrect (answerCode 1),
    cat_beforeanswerrate (0 when the count is 0) and cat_beforeelapsed (sum of
    non-NULL ``elapsed``, 0 if none).  A key has few values, so each is cut
    into time chunks and scanned in parallel.
    """
    chunked = time_chunks(df, [key], TS, rows_per_chunk)
    scanned = prefix_aggregates(
        chunked,
        [key],
        [TS, ROW_ID],
        {
            "cat_beforecount": ("sum", F.lit(1)),
            "cat_beforecorrect": ("sum", correct()),
            "cat_beforeelapsed": ("sum", F.coalesce(F.col("elapsed"), F.lit(0.0))),
        },
    )
    return scanned.withColumns(
        {
            "cat_beforecount": F.col("cat_beforecount").cast("long"),
            "cat_beforecorrect": F.col("cat_beforecorrect").cast("long"),
            "cat_beforeanswerrate": safe_ratio(F.col("cat_beforecorrect"), F.col("cat_beforecount")),
        }
    ).drop(CHUNK, HOT)


def test_mean_solving_time(df: DataFrame) -> DataFrame:
    """Per (userID, testId): n_rows and the mean raw_elapsed of all rows but the last.

    The last row is found with ``max`` of a (Timestamp, row_id, raw) struct,
    so the aggregation keeps its map-side pre-aggregation and no group is
    gathered in one place.  NULL for a one-row group.
    """
    last = F.max(F.struct(F.col(TS), F.col(ROW_ID), F.col("raw_elapsed").alias("raw")))
    return (
        df.groupBy(USER, TEST)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("raw_elapsed").alias("_s"), last.alias("_last"))
        .select(
            USER,
            TEST,
            "n_rows",
            F.try_divide(F.col("_s") - F.col("_last.raw"), F.col("n_rows") - 1).alias("mean_excluding_last"),
        )
    )


def test_edge_rows(clean: DataFrame) -> DataFrame:
    """First and last row_id of each (userID, testId) group in (Timestamp, row_id) order."""
    key = F.struct(F.col(TS), F.col(ROW_ID))
    edges = clean.groupBy(USER, TEST).agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    return edges.selectExpr(
        USER, TEST, f"stack(2, 'first', _first.{ROW_ID}, 'last', _last.{ROW_ID}) AS (edge, {ROW_ID})"
    )


def group_edge_rows(df: DataFrame, keys: Sequence[str], n: int = 1, last: bool = False) -> DataFrame:
    """The first (or last) ``n`` rows of each ``keys`` group in (Timestamp, row_id) order.

    Adds ``edge_rank`` (1 for the first or last row).  A rank filter over a
    window lets Spark limit each group to ``n`` rows inside every partition
    before the shuffle, so a huge group sends only ``n`` rows per partition.
    """
    order = [F.col(TS).desc(), F.col(ROW_ID).desc()] if last else [F.col(TS), F.col(ROW_ID)]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("edge_rank", F.row_number().over(w)).where(F.col("edge_rank") <= n)
