"""Column expressions: item id parts, calendar parts, outcomes and ratios.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlog.schema import ANSWER, ITEM, TEST, TS

# An item id is "A", a three-digit category, a three-digit paper and a
# three-digit question number.  Only ASCII digits are accepted.
ITEM_ID_PATTERN = r"^A[0-9]{9}\z"

WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def clean_item_id(col: Column | str = ITEM) -> Column:
    """Item id with surrounding white space removed and letters upper-cased.

    Nearly all ids are clean already; only the others are worked on.
    """
    item = F.col(col) if isinstance(col, str) else col
    return F.when(item.rlike(ITEM_ID_PATTERN), item).otherwise(F.upper(F.btrim(item, F.lit(WHITE_SPACE))))


def label(col: str = ANSWER) -> Column:
    """The outcome with the 'to predict' sentinel -1 read as unknown."""
    return F.when(F.col(col).isin(0, 1), F.col(col))


def answered(col: str = ANSWER) -> Column:
    """True for rows with a known outcome (0 or 1)."""
    return F.col(col).isin(0, 1)


def correct(col: str = ANSWER) -> Column:
    """1 for a correct answer, else 0 (wrong, unknown or missing)."""
    return F.when(F.col(col) == 1, 1).otherwise(0)


def safe_ratio(numerator: Column, denominator: Column, empty: float | None = 0.0) -> Column:
    """numerator / denominator, with ``empty`` where the denominator is 0 or NULL."""
    ratio = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return ratio if empty is None else F.coalesce(ratio, F.lit(empty))


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` as a double, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1e6)


def item_id_parts(df: DataFrame, item: str = ITEM, test: str = TEST, segments: bool = False) -> DataFrame:
    """Add first3, mid3 and last3 from a clean item id.

    first3 is the single category digit (character 3), mid3 the paper number
    (characters 5-7) and last3 the question number (characters 8-10).  With
    ``segments`` the three-character text segments are added too:
    category_seg, paper_seg, question_seg and test_paper_seg (characters 8-10
    of the test id).
    """
    c = F.col(item)
    out = df.withColumns(
        {
            "first3": F.substring(c, 3, 1).cast("int"),
            "mid3": F.substring(c, 5, 3).cast("int"),
            "last3": F.substring(c, 8, 3).cast("int"),
        }
    )
    if segments:
        out = out.withColumns(
            {
                "category_seg": F.substring(c, 2, 3),
                "paper_seg": F.substring(c, 5, 3),
                "question_seg": F.substring(c, 8, 3),
                "test_paper_seg": F.substring(F.col(test), 8, 3),
            }
        )
    return out


def calendar_parts(df: DataFrame, ts: str = TS, extra: bool = False) -> DataFrame:
    """Add month, day, weekday (Monday 0), hour and min of a zone-less timestamp.

    With ``extra`` also year and weekofyear (ISO 8601 week).
    """
    t = F.col(ts)
    cols = {
        "month": F.month(t),
        "day": F.dayofmonth(t),
        "weekday": F.weekday(t),
        "hour": F.hour(t),
        "min": F.minute(t),
    }
    if extra:
        cols = {"year": F.year(t), **cols, "weekofyear": F.weekofyear(t)}
    return df.withColumns(cols)
