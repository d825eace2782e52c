"""Compute text metrics in an Arrow UDF, one block at a time to bound memory usage."""

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reportdock.llm.rows import add_struct_fields, sanitise_text
from reportdock.llm.texts import blocks, to_struct_array
from reportdock.tasks import limit_arrow_batch_size


def add_text_metrics(
    df: DataFrame,
    schema: str,
    metrics_fn: Callable[[pa.Array], dict],
    column: str = "text",
) -> DataFrame:
    """Add the columns in `schema`, which `metrics_fn` returns as a dict for each block of texts.

    Only the text column is sent to Python workers, and there is no shuffle.
    """
    limit_arrow_batch_size(df.sparkSession)
    struct_type = StructType.fromDDL(schema)
    field_names = struct_type.names
    arrow_type = to_arrow_type(struct_type)

    def measure_block(block: pa.Array) -> pa.Array:
        columns = metrics_fn(block)
        return to_struct_array(**{name: columns[name] for name in field_names}).cast(
            arrow_type
        )

    @F.arrow_udf(struct_type)
    def measure_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(measure_block, blocks(texts))
        _release_memory()

    return add_struct_fields(df, measure_texts(sanitise_text(column)), field_names)


def _release_memory() -> None:
    """Free unused memory so a reused worker does not retain its peak usage in later stages."""
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
