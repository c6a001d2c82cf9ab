"""Bloom filters that avoid shuffling rows a join or deduplication cannot affect.

A `Sieve` sets three bits per key hash in a bounded-size table, which is broadcast. It has no false
negatives, but its false positive rate grows as it fills, so candidate matches still need an exact
join or deduplication.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit slots (rows) per filter. The false positive rate is about 1% at ten million keys.
SLOTS = 2**21


@dataclass(frozen=True)
class Sieve:
    """A blocked Bloom filter over a set of keys, stored as one bitmask per slot."""

    slots: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, *keys: str) -> "Sieve":
        """Build a Bloom filter from all keys in `rows`."""
        return cls._of_hashes(rows.select(F.xxhash64(*keys).alias("hash")))

    @classmethod
    def of_repeats(cls, rows: DataFrame, *keys: str) -> "Sieve":
        """Build a Bloom filter from the duplicate keys in `rows`. Only key hashes are shuffled to find them."""
        return cls._of_hashes(
            rows.groupBy(F.xxhash64(*keys).alias("hash")).count().filter("count > 1")
        )

    @classmethod
    def _of_hashes(cls, hashes_df: DataFrame) -> "Sieve":
        slot, mask = _slot_and_mask(F.col("hash"))
        return cls(
            hashes_df.groupBy(slot.alias("_slot")).agg(F.bit_or(mask).alias("_bits"))
        )

    def split(
        self, rows: DataFrame, *keys: Column | str
    ) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into candidate matches and definite non-matches. Key types must match the filter's."""
        slot, mask = _slot_and_mask(F.xxhash64(*keys))
        might_contain = (F.col("_slot") == slot) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        slots_df = F.broadcast(self.slots)
        return rows.join(slots_df, might_contain, "semi"), rows.join(
            slots_df, might_contain, "anti"
        )


def _slot_and_mask(key_hash: Column) -> tuple[Column, Column]:
    # shiftleft uses only the lowest six bits of the shift amount, so the offsets need no masking.
    bit_offsets = (
        F.shiftrightunsigned(key_hash, start).cast("int") for start in (46, 52, 58)
    )
    first, second, third = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
        for offset in bit_offsets
    )
    return key_hash.bitwiseAND(SLOTS - 1), first.bitwiseOR(second).bitwiseOR(third)
