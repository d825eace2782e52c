"""A blocked Bloom filter stored as a DataFrame.

Each key hashes to one 256-bit block and sets two bits in each of its four words. Blocks are built
by a grouped bitwise OR and probed by a join, so the filter never has to fit on one machine. At 16
keys per block, it uses 2.5 bytes per key and has a false positive rate of about 1 in 750.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportdock.operators.joins import join_lookup

_KEYS_PER_BLOCK = 16
_WORDS = range(4)


def build_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the non-empty blocks of a filter sized for the keys. `blocks` is the total count."""
    approx_key_count = F.approx_count_distinct(F.xxhash64(*keys), 0.05)
    num_blocks = df.agg(approx_key_count).first()[0] // _KEYS_PER_BLOCK + 1
    word_aggs = [F.expr(f"bit_or(mask_{word}) AS word_{word}") for word in _WORDS]
    bloom = _add_hash_columns(df, keys, num_blocks).groupBy("block").agg(*word_aggs)
    return bloom.withColumn("blocks", F.lit(num_blocks).cast("bigint"))


def probe_filter(
    df: DataFrame, bloom: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a boolean column that is false only if the row's key is definitely not in the filter."""
    size_row = bloom.select("blocks").first()
    all_bits_set = " AND ".join(
        f"word_{word} & mask_{word} = mask_{word}" for word in _WORDS
    )
    probed = join_lookup(
        _add_hash_columns(df, keys, size_row.blocks if size_row else 1),
        bloom,
        ["block"],
    )
    return probed.selectExpr(*df.columns, f"({all_bits_set}) IS TRUE AS {output_col}")


def _add_hash_columns(df: DataFrame, keys: Sequence[str], num_blocks: int) -> DataFrame:
    def bit_mask(index: int) -> str:
        return f"shiftleft(1L, int(shiftright(bits, {6 * index}) & 63))"

    key_sql = ", ".join(keys)
    masks = [
        f"{bit_mask(2 * word)} | {bit_mask(2 * word + 1)} AS mask_{word}"
        for word in _WORDS
    ]
    return df.selectExpr(
        "*",
        f"pmod(xxhash64({key_sql}), {num_blocks}L) AS block",
        f"xxhash64({key_sql}, 'bits') AS bits",
    ).selectExpr("*", *masks)
