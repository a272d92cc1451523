"""CSV readers and the submission writer: exact round trips."""

from __future__ import annotations

import datetime as dt
import glob

from learnlog.plans import logs
from learnlog.sources.tables import (
    read_predictions_csv,
    submission_name,
    write_submission_csv,
)

# Made-up rows: columns in another order, text with commas, quotes and line breaks, and cells of the wrong type.
TRAIN = """KnowledgeTag,userID,assessmentItemID,testId,answerCode,Timestamp
100,1,A010001001,A010000001,1,2020-03-02 09:00:00
,1," a010001002 ",A010000001,0,2020-03-02 09:00:10
7,1,"A, ""quoted""
line",A010000001,0,2020-03-02 09:00:20
7,one,A010001001,A010000001,1.5,someday
7,1,A010001001,A010000001
100,1,A010001001,A010000001,1,2020-03-02 09:00:00
"""
TEST = """userID,assessmentItemID,testId,answerCode,Timestamp,KnowledgeTag
2,A030003001,A030000003,-1,2020-12-31 09:00:00,7
"""


def test_csv_logs_are_numbered_and_cleaned(spark, tmp_path):
    (tmp_path / "train.csv").write_text(TRAIN)
    (tmp_path / "test.csv").write_text(TEST)
    out = f"{tmp_path}/out"
    clean = logs.ingest_csv_logs(spark, f"{tmp_path}/train.csv", f"{tmp_path}/test.csv", out)
    day = dt.datetime(2020, 3, 2, 9)
    assert [tuple(r) for r in clean.orderBy("row_id").collect()] == [
        (0, 1, "A010001001", "A010000001", 1, day, 100, False),
        (1, 1, "A010001002", "A010000001", 0, day + dt.timedelta(seconds=10), None, False),
        (6, 2, "A030003001", "A030000003", -1, dt.datetime(2020, 12, 31, 9), 7, True),
    ]
    rejected = spark.read.parquet(f"{out}/quarantine").collect()
    assert [(r["row_id"], r["assessmentItemID"], r["reasons"]) for r in rejected] == [(2, 'A, "quoted"\nline', ["bad_item"])]
    unreadable = {r["row_id"]: r for r in spark.read.parquet(f"{out}/unreadable").collect()}
    assert unreadable.keys() == {3, 4} and unreadable[4]["unreadable"] == ["cells"]
    assert sorted(unreadable[3]["unreadable"]) == ["Timestamp", "answerCode", "userID"]
    assert (unreadable[3]["cells"]["userID"], unreadable[3]["cells"]["Timestamp"]) == ("one", "someday")


def test_rows_of_many_csv_files_are_numbered_in_order_of_the_files(spark, tmp_path):
    # Made-up answers; the tag tells a row's place.
    header, row = "userID,assessmentItemID,testId,answerCode,Timestamp,KnowledgeTag", "1,A010001001,A010000001,1,2020-03-02 09:00:00,"
    for folder, sizes in {"train": [3, 0, 40, 1], "test": [2, 5]}.items():
        (tmp_path / folder).mkdir()
        first = 0 if folder == "train" else 44
        for k, n in enumerate(sizes):
            places = range(first, first + n)
            (tmp_path / folder / f"part-{k}.csv").write_text("\n".join([header, *(f"{row}{p}" for p in places)]) + "\n")
            first += n
    out = f"{tmp_path}/out"
    clean = logs.ingest_csv_logs(spark, f"{tmp_path}/train", f"{tmp_path}/test", out)
    assert sorted((r["row_id"], r["KnowledgeTag"]) for r in clean.collect()) == [(p, p) for p in range(51)]
    # Readable rows aren't stored a second time as text.
    assert spark.read.parquet(f"{out}/delivered").where("cells IS NOT NULL").isEmpty()


def test_submission_round_trip(spark, tmp_path):
    scores = spark.createDataFrame([(2, 0.25), (0, 1e-5), (1, 0.75)], "id long, prediction double")
    when = dt.datetime(2024, 1, 16, 17, 7, 18)
    path = write_submission_csv(scores, str(tmp_path), "gbt", 0.98816, 0.93724, when)
    assert path.endswith("/20240116_170718_gbt_auc_0.9882_acc_0.9372.csv")
    back = read_predictions_csv(spark, path)
    assert sorted(back.collect()) == sorted(scores.collect())
    assert glob.glob(f"{path}/part-*")
    assert submission_name("gbt", None, None, when) == "20240116_170718_gbt.csv"
