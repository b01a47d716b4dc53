"""Deterministic pseudorandom values derived from a seed and a row key.

`rand(seed)` depends on partitioning, so its output varies across clusters. Hashing the key is
independent of partitioning and produces the same rows on task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    datediff,
    element_at,
    greatest,
    lit,
    pmod,
    xxhash64,
)


@dataclass(frozen=True)
class RandomSampler:
    """Uniform sampler that hashes the `key` column. Different salts produce independent samples."""

    seed: int
    key: str

    def between(self, salt: str, low: int, high: int | Column) -> Column:
        """Return a random integer in [`low`, `high`]."""
        return (
            pmod(xxhash64(lit(f"{self.seed}:{salt}"), self.key), lit(high - low + 1))
            + low
        )

    def fraction(self, salt: str) -> Column:
        """Return a random double in [0, 1)."""
        return self.between(salt, 0, 2**53 - 1) / 2**53

    def day(self, salt: str, start: Column, end: Column) -> Column:
        """Return a random date in [`start`, `end`], or `start` if it is after `end`."""
        span_days = greatest(datediff(end, start), lit(0))
        return date_add(start, self.between(salt, 0, span_days).cast("int"))

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        return element_at(
            lit(list(options)), self.between(salt, 1, len(options)).cast("int")
        )
