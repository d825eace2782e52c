"""Helpers for adding result columns to documents and joining narrow result tables back to them.

Everything here uses DataFrame operations only.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportdock.operators.joins import apply_join_hint
from reportdock.sources.folders import materialize


def sanitise_text(col_name: str = "text") -> Column:
    """Return the text column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def add_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Expand a struct whose fields are `field_names` into columns, replacing any that exist.

    The struct goes through a generator so that downstream filters and projections don't recompute it.
    """
    return df.drop(*field_names).select("*", F.inline(F.array(struct)))


def filter_by_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Run `operator` on `text` and `lang`; return input rows whose results meet `condition`."""
    input_cols = [name for name in ("text", "lang") if name in docs.columns]
    packed = docs.select(F.struct("*").alias("row"), *input_cols)
    return operator(packed).filter(condition).select("row.*")


def document_key(*content_cols: str) -> Column:
    """Build a compact `key` of `doc_id` and a content hash to distinguish duplicate or null ids."""
    digest = F.xxhash64(
        *(part for name in content_cols for part in (F.isnull(name), F.col(name)))
    )
    return F.struct("doc_id", digest.alias("digest")).alias("key")


def join_by_key(
    docs: DataFrame, key: Column, results: DataFrame, how: str
) -> DataFrame:
    """Join documents to a narrow result table on `key`, avoiding column name collisions."""
    temp_key_col = _temp_column_name()
    result_cols = [column for column in results.columns if column != "key"]
    renamed = results.withColumnRenamed("key", temp_key_col)
    return (
        docs.drop(*result_cols)
        .join(renamed, key == F.col(temp_key_col), how)
        .drop(temp_key_col)
    )


def select_one_row_per_key(
    docs: DataFrame, key: Column, selected_keys: DataFrame
) -> DataFrame:
    """Return one document per `key` in `selected_keys`, adding its other columns except `rows`.

    `rows` is the number of document rows with that key. Only keys with several rows need
    deduplicating, so all other texts go through a hash join and are never sorted.
    """
    selected_keys = materialize(selected_keys)
    unique_keys, duplicate_keys = (
        selected_keys.filter(condition).drop("rows")
        for condition in ("rows = 1", "rows > 1")
    )
    unique_docs = join_by_key(docs, key, unique_keys.hint("shuffle_hash"), "inner")
    if not (n_duplicate_keys := duplicate_keys.count()):
        return unique_docs
    duplicate_docs = join_by_key(
        docs, key, apply_join_hint(duplicate_keys, n_duplicate_keys), "inner"
    )
    # Wrap the key so deduplication doesn't reuse the join's shuffle and Spark can split hot keys.
    temp_key_col = _temp_column_name()
    return unique_docs.union(
        duplicate_docs.withColumn(temp_key_col, F.struct(key))
        .dropDuplicates([temp_key_col])
        .drop(temp_key_col)
    )


def _temp_column_name() -> str:
    return f"key_{uuid.uuid4().hex}"
