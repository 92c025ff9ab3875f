"""A scalable Bloom filter stored as a table, so it can be built with an aggregation and probed with a join.

It is a split-block filter (Putze, Sanders and Singler, 2007): a key sets one bit in each word of one block,
and every block is a row. No task ever holds the whole filter. When it reaches capacity, a larger generation
is added, and lookups probe all generations. Each has a lower fill ratio than the previous one, so the combined
false positive rate stays bounded as the filter grows (Almeida et al., 2007).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_COLUMNS = [f"word_{i}" for i in range(8)]

# The first generation has 16 bits per key, for a false positive rate of about 0.1% at capacity.
_MEMBERS_PER_BLOCK = 32
_TIGHTENING_RATIO = 0.93


@dataclass(frozen=True)
class BloomLayout:
    """Maps keys to blocks and bits, given the number of ``blocks`` in each generation."""

    blocks: tuple[int, ...] = ()

    @property
    def newest(self) -> int:
        """The index of the generation that new keys are inserted into."""
        return len(self.blocks) - 1

    @property
    def most_bits(self) -> int:
        """The number of set bits at which the newest generation reaches capacity."""
        fill_ratio = 1 - math.exp(
            -_MEMBERS_PER_BLOCK * _TIGHTENING_RATIO**self.newest / 64
        )
        return math.ceil(fill_ratio * self.blocks[-1] * len(WORD_COLUMNS) * 64)

    def grown(self, min_capacity: int) -> BloomLayout:
        """Return a layout with a new generation that fits ``min_capacity`` keys and is at least twice as large as the last."""
        required_blocks = (
            int(
                min_capacity
                / (_MEMBERS_PER_BLOCK * _TIGHTENING_RATIO ** len(self.blocks))
            )
            + 1
        )
        return BloomLayout(
            (*self.blocks, max(required_blocks, 2 * max(self.blocks, default=0)))
        )

    def places(self, key_col: str) -> Column:
        """Return an array of the key's block index in each generation."""
        return F.array(
            *(
                F.pmod(F.xxhash64(key_col), F.lit(num_blocks))
                for num_blocks in self.blocks
            )
        )

    def bits(self, key_col: str) -> dict[str, Column]:
        """Return the key's bit mask for each of the `WORD_COLUMNS` in the row's ``generation``."""
        key_hash = F.xxhash64(key_col, "generation")
        offsets = (
            F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(len(WORD_COLUMNS))
        )
        return {
            word: F.call_function("shiftleft", F.lit(1).cast("long"), offset)
            for word, offset in zip(WORD_COLUMNS, offsets)
        }

    def contains(self, key_col: str) -> Column:
        """Check whether all of the key's bits are set in the row's `WORD_COLUMNS`; false if they are null."""
        bit_checks = (
            F.col(word).bitwiseAND(mask) != 0
            for word, mask in self.bits(key_col).items()
        )
        return F.coalesce(
            reduce(lambda left, right: left & right, bit_checks), F.lit(False)
        )
