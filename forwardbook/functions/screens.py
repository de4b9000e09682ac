"""Join pre-filters that drop non-matching rows at scan time, before the shuffle.

Join keys are inserted into a split-block Bloom filter. A key's hash selects one block, and one bit in each of the
block's words. Blocks are stored as rows of a small table, so building the filter is an aggregation and probing it is
a broadcast semi-join in the scan stage. The filter uses 12 bits per key, regardless of key width.

Keys whose last column is an integer can also be filtered exactly with a bitmap. It uses one bit per key for
consecutive values, and one row per key for sparse values.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# 64-bit words per block and target keys per block, giving a false positive rate of about 0.5%.
BLOCK_WORDS, KEYS_PER_BLOCK = 8, 42
# Caps the filter size at 64 MB.
MAX_BLOCKS = 1_000_000
# Above this, the false positive rate exceeds one third and the filter is not worth broadcasting.
MAX_KEYS_PER_BLOCK = 128


def bloom_block_index(key: list[str], num_blocks: int) -> Column:
    return pmod(xxhash64(lit("block"), *key), lit(num_blocks))


def bloom_bit_masks(key: list[str]) -> list[Column]:
    """Return a key's single-bit mask for each word of its block."""
    offsets = [
        shiftright(xxhash64(*key), 6 * i).bitwiseAND(63).cast("int")
        for i in range(BLOCK_WORDS)
    ]
    return [
        call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets
    ]


@dataclass(frozen=True)
class KeyScreen:
    """Bloom filter over a DataFrame's ``key`` columns. ``words`` is None if the row count exceeds its capacity."""

    key: list[str]
    blocks: int
    words: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, key: list[str], max_blocks: int = MAX_BLOCKS
    ) -> "KeyScreen":
        """Build a Bloom filter from ``df``. Checkpoint ``df`` first, as it is counted eagerly and then read again."""
        row_count = df.count()
        num_blocks = min(max(math.ceil(row_count / KEYS_PER_BLOCK), 1), max_blocks)
        if row_count > num_blocks * MAX_KEYS_PER_BLOCK:
            return cls(key, 0, None)
        words = [
            bit_or(mask).alias(f"screen_word_{i}")
            for i, mask in enumerate(bloom_bit_masks(key))
        ]
        return cls(
            key,
            num_blocks,
            df.groupBy(bloom_block_index(key, num_blocks).alias("screen_block")).agg(
                *words
            ),
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, including duplicates, plus a few false positives.

        The key column types must match those used to build the filter.
        """
        if self.words is None:
            return df
        bit_checks = [
            col(f"screen_word_{i}").bitwiseAND(mask) != 0
            for i, mask in enumerate(bloom_bit_masks(self.key))
        ]
        block_matches = bloom_block_index(self.key, self.blocks) == col("screen_block")
        return df.join(
            broadcast(self.words), reduce(and_, bit_checks, block_matches), "left_semi"
        )


def bitmap_position(value_col: str) -> tuple[Column, Column]:
    """Return the bitmap word index and bit mask for an integer column."""
    mask = call_function(
        "shiftleft", lit(1).cast("long"), col(value_col).bitwiseAND(63).cast("int")
    )
    return shiftright(value_col, 6), mask


def build_bitmap(df: DataFrame, value_col: str, group_col: str) -> DataFrame:
    """Build a bitmap of ``value_col`` for each ``group_col`` value, with one row per non-empty word."""
    word_index, mask = bitmap_position(value_col)
    return df.groupBy(
        col(group_col).alias("bitmap_scope"), word_index.alias("bitmap_word")
    ).agg(bit_or(mask).alias("bits"))


def max_bitmap_words(low: int, high: int) -> int:
    """Return an upper bound on the number of bitmap words needed for values from ``low`` to ``high``."""
    return (high - low) // 64 + 2


def bitmap_join_condition(value_col: str, group_col: str) -> Column:
    """Return a join condition that matches a row if and only if its value is set in its group's bitmap."""
    word_index, mask = bitmap_position(value_col)
    word_matches = (col(group_col) == col("bitmap_scope")) & (
        word_index == col("bitmap_word")
    )
    return word_matches & (col("bits").bitwiseAND(mask) != 0)
