"""Readers and writers for the answer logs and prediction tables."""

from learnlog.sources.tables import (
    read_answer_logs,
    read_interactions_csv,
    read_predictions_csv,
    read_table,
    write_submission_csv,
    write_table,
)

__all__ = [
    "read_answer_logs",
    "read_interactions_csv",
    "read_predictions_csv",
    "read_table",
    "write_submission_csv",
    "write_table",
]
