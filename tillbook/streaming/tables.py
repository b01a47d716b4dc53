"""Incremental tables where each micro-batch writes only its own rows, regardless of table size."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by

from tillbook.sources.warehouse import Draft, Release


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table that uses tiered compaction to avoid accumulating one directory per batch.

    Every `fan_in` appends are compacted into one directory, every `fan_in` of those are compacted again, and so on.
    Both the directory count and the write amplification grow logarithmically with the number of batches.
    """

    name: str
    keys: Sequence[str]
    fan_in: int = field(default=16, kw_only=True)

    def add(self, draft: Draft, df: DataFrame) -> None:
        if num_to_compact := self._folders_to_absorb(draft):
            compacted = self._merged(
                draft.take_latest(self.name, num_to_compact).unionByName(df)
            )
            df = compacted.sortWithinPartitions(*self.keys)
        draft.append(self.name, df)

    def read(self, release: Release) -> DataFrame:
        return release.read(self.name)

    def _merged(self, df: DataFrame) -> DataFrame:
        return df

    def _folders_to_absorb(self, draft: Draft) -> int:
        counter_key = f"{self.name} additions"
        append_count = draft.notes[counter_key] = draft.notes.get(counter_key, 0) + 1
        levels = 0
        while append_count % self.fan_in ** (levels + 1) == 0:
            levels += 1
        return levels * (self.fan_in - 1)


@dataclass(frozen=True)
class AggregatingTable(AppendOnlyTable):
    """A table that merges appended rows into one row per key, using an aggregate function for each column.

    Rows are aggregated during compaction and on read. A table marked `small` is fully compacted on every batch.
    """

    folds: Mapping[str, Callable[[str], Column]]
    small: bool = False

    def add(self, draft: Draft, df: DataFrame) -> None:
        """Append a batch's rows. `df` must contain at most one row per key."""
        super().add(
            draft,
            df.select(*self.keys, *self.folds, lit(draft.number).alias("release")),
        )

    def read(self, release: Release) -> DataFrame:
        df = super().read(release)
        return (df if len(release.folders(self.name)) == 1 else self._merged(df)).drop(
            "release"
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        agg_funcs = {**self.folds, "release": F.max}
        return df.groupBy(*self.keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        )

    def _folders_to_absorb(self, draft: Draft) -> int:
        return (
            len(draft.folders(self.name))
            if self.small
            else super()._folders_to_absorb(draft)
        )


def latest(column: str) -> Column:
    """Return an aggregate expression for the value of `column` from the most recent release."""
    return max_by(column, "release")
