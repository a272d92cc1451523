"""Column names and declared schemas of the tables the jobs read."""

from pyspark.sql import types as T

ROW_ID = "row_id"
USER = "userID"
ITEM = "assessmentItemID"
TEST = "testId"
ANSWER = "answerCode"
TS = "Timestamp"
TAG = "KnowledgeTag"
IS_TEST = "is_test"

# A learner's rows are ordered by start time; the delivery id breaks ties.
SEQUENCE_ORDER = (TS, ROW_ID)

ANSWER_LOG = T.StructType(
    [
        T.StructField(ROW_ID, T.LongType()),
        T.StructField(USER, T.LongType()),
        T.StructField(ITEM, T.StringType()),
        T.StructField(TEST, T.StringType()),
        T.StructField(ANSWER, T.IntegerType()),
        T.StructField(TS, T.TimestampNTZType()),
        T.StructField(TAG, T.IntegerType()),
    ]
)

CLEAN_LOG = T.StructType(list(ANSWER_LOG.fields) + [T.StructField(IS_TEST, T.BooleanType())])

SUBMISSION = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("prediction", T.DoubleType())]
)

MODEL_PREDICTIONS = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)

HOLDOUT_SCORES = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
    ]
)

MODEL_SCORES = T.StructType(
    [T.StructField("model", T.StringType()), T.StructField("auc", T.DoubleType())]
)

BLEND_WEIGHTS = T.StructType(
    [T.StructField("model", T.StringType()), T.StructField("weight", T.DoubleType())]
)

TABLE_SCHEMAS = {
    "train_log": ANSWER_LOG,
    "test_log": ANSWER_LOG,
    "submission_template": SUBMISSION,
    "model_predictions": MODEL_PREDICTIONS,
    "holdout_scores": HOLDOUT_SCORES,
    "model_scores": MODEL_SCORES,
    "blend_weights": BLEND_WEIGHTS,
}

# The twelve columns the model table codes as categories, in feature order.
CATEGORICAL_COLUMNS = (
    USER,
    ITEM,
    TEST,
    TAG,
    "month",
    "day",
    "weekday",
    "hour",
    "min",
    "first3",
    "mid3",
    "last3",
)
