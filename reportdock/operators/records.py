"""Deduplication of report records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from reportdock.operators.ordering import first_per_key, last_per_key
from reportdock.schemas import CAPTURE_ORDER, REPORT_KEY


def deduplicate_records(
    records: DataFrame, keys: Sequence[str] = REPORT_KEY, *aggregates: Column
) -> DataFrame:
    """Keep the latest published row per key, breaking ties by the remaining columns in order."""
    return last_per_key(records, keys, ["date_published"], *aggregates)


def get_first_captures(rows: DataFrame, keys: Sequence[str] = REPORT_KEY) -> DataFrame:
    """Return the earliest captured listing row for each key."""
    return first_per_key(rows, keys, CAPTURE_ORDER)
