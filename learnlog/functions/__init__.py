"""Column expressions shared by the operators."""

from learnlog.functions.columns import (
    answered,
    calendar_parts,
    clean_item_id,
    correct,
    item_id_parts,
    label,
    safe_ratio,
    seconds_between,
)

__all__ = [
    "answered",
    "calendar_parts",
    "clean_item_id",
    "correct",
    "item_id_parts",
    "label",
    "safe_ratio",
    "seconds_between",
]
