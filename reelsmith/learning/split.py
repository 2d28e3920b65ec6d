"""Time-based train/test split shared by all models: train on older catalog entries, test on newer ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

TRAINING_END = date(2023, 6, 1)


def is_before_cutoff(training_end: date) -> Column:
    """Return whether ``created_at`` is before ``training_end``. A null timestamp yields false, never null."""
    return expr(f"(created_at < TIMESTAMP_NTZ '{training_end.isoformat()}') IS TRUE")
