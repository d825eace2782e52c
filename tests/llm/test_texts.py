"""Tests for splitting Arrow batches into blocks and limiting batch size."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reportdock.llm.measures import limit_arrow_batch_size
from reportdock.llm.texts import BLOCK_BYTES, blocks

ARROW_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 300_000, BLOCK_BYTES + 1]), min_size=1, max_size=8)
)
def test_blocks_preserve_all_texts_and_exceed_limit_by_at_most_one_text(lengths):
    text_blocks = [
        block.to_pylist()
        for block in blocks(pa.array(["x" * length for length in lengths]))
    ]
    assert [len(text) for block in text_blocks for text in block] == lengths
    assert all(
        block and sum(map(len, block[1:])) <= BLOCK_BYTES for block in text_blocks
    )


def test_limits_arrow_batch_size_unless_already_configured(spark, configure):
    configure({ARROW_BATCH_BYTES_OPTION: "12345"})
    limit_arrow_batch_size(spark)
    assert spark.conf.get(ARROW_BATCH_BYTES_OPTION) == "12345"
    spark.conf.unset(ARROW_BATCH_BYTES_OPTION)
    limit_arrow_batch_size(spark)
    assert int(spark.conf.get(ARROW_BATCH_BYTES_OPTION)) == 2 * BLOCK_BYTES
