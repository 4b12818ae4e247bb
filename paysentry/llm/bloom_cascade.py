"""Exact membership tests with a Bloom filter cascade (Larisch et al., 2017) on the DataFrame API.

The first level holds the member keys. The second holds the first level's false positives within the
key universe, the third holds the members that pass the second, and so on until a level has no false
positives. Lookups are then exact for every key in the universe and require no join.
"""

from dataclasses import dataclass
from math import ceil, log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.session import truncate_lineage

_LATER_HASHES = 4
# The size of the bitmaps that Spark's `bitmap_construct_agg` builds.
_BITMAP_BYTES = 4096


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over strings with a false positive rate of about 1 in 2 ** `hashes`."""

    bits: bytes
    hashes: int
    seed: int

    @classmethod
    def of(
        cls, keys: DataFrame, n_keys: int, n_hashes: int, seed: int
    ) -> "BloomFilter":
        """Build a filter from `n_keys` values of `key`, collecting only bitmaps to the driver."""
        n_bytes = ceil(n_keys * n_hashes / log(2) / 8)
        bit_positions = F.array(*_places(F.col("key"), n_bytes, n_hashes, seed))
        bit_position = F.col("place")
        bits_per_bitmap = 8 * _BITMAP_BYTES
        bitmaps = dict(
            keys.select(F.explode(bit_positions).alias("place"))
            .groupBy(F.floor(bit_position / bits_per_bitmap))
            .agg(F.bitmap_construct_agg(bit_position % bits_per_bitmap))
            .collect()
        )
        parts = (
            bitmaps.get(i, bytes(_BITMAP_BYTES))
            for i in range(ceil(n_bytes / _BITMAP_BYTES))
        )
        return cls(b"".join(parts)[:n_bytes], n_hashes, seed)

    def admits(self, key: Column) -> Column:
        """Check whether the filter might contain `key`, short-circuiting on the first unset bit."""
        bits = F.lit(self.bits)

        def is_set(bit_position: Column) -> Column:
            byte = F.substring(bits, F.shiftright(bit_position, 3).cast("int") + 1, 1)
            return (
                F.getbit(F.ascii(F.decode(byte, "ISO-8859-1")), bit_position % 8) == 1
            )

        return F.forall(
            F.array(*_places(key, len(self.bits), self.hashes, self.seed)), is_set
        )


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filters where each level after the first holds the previous level's false positives."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(cls, members: DataFrame, universe: DataFrame) -> "BloomCascade":
        """Build a cascade that separates the `key` values in `members` from the rest of `universe`.

        The first level is sized to produce about as many false positives as there are members, so
        only that many keys are shuffled. The cascade uses about 1.44 * log2(universe / members) + 7
        bits per member: under 9 bytes even for a universe of a trillion keys.
        """
        include = truncate_lineage(members.select("key").distinct())
        n_keys = include.count()
        if not n_keys:
            return cls(())
        universe_size = universe.agg(F.approx_count_distinct("key")).first()[0]
        first = BloomFilter.of(
            include, n_keys, int(log2(max(2, universe_size / n_keys))), seed=0
        )
        candidates = (
            universe.select("key").filter(first.admits(F.col("key"))).distinct()
        )
        exclude = include
        include = truncate_lineage(candidates.join(include, "key", "left_anti"))
        levels = [first]
        while n_keys := include.count():
            levels.append(
                BloomFilter.of(include, n_keys, _LATER_HASHES, seed=len(levels))
            )
            exclude, include = include, truncate_lineage(
                exclude.filter(levels[-1].admits(F.col("key")))
            )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Check whether `key` is a member. Exact only for keys in the universe."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.admits(key) & ~is_member
        return is_member


def _places(key: Column, n_bytes: int, n_hashes: int, seed: int) -> list[Column]:
    return [
        F.pmod(F.xxhash64(F.lit(seed << 8 | i), key), F.lit(8 * n_bytes))
        for i in range(n_hashes)
    ]
