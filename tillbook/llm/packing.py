"""Pack document pieces into training sequences using bounded-space online best-fit bin packing.

Pieces are hash-partitioned into roughly equal shards regardless of source, and each shard is streamed
through a fixed number of open bins. Best fit wastes the least space when long pieces come first, but
sorting a whole shard by descending length would require all its bins to be open at once. Each shard is
therefore split into waves: groups sorted by descending length and small enough for the open bins.
Each shard wastes about one partially filled sequence.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillbook.llm.documents import pack_row, unpack_with_outputs
from tillbook.plans.staging import stage_and_count

_SEQUENCES_PER_SHARD = 2**32


class OpenBins:
    """Track up to `limit` open bins, using a bitset where bit s is set if any bin has exactly s free slots."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._free_spaces = 0
        self._bins_by_space = defaultdict(list)
        self._open = self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin that fits it, and return the bin id and the item's offset.

        If no bin fits, open a new one, closing the fullest open bin if the limit would be exceeded.
        """
        if candidate_mask := self._free_spaces >> length:
            free_space = length + _lowest_set_bit(candidate_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._started
            self._started += 1
        if free_space > length:
            if self._open == self._limit:
                self._take(_lowest_set_bit(self._free_spaces))
            self._keep(bin_id, free_space - length)
        return bin_id, self._capacity - free_space

    def _keep(self, bin_id: int, free_space: int) -> None:
        self._bins_by_space[free_space].append(bin_id)
        self._free_spaces |= 1 << free_space
        self._open += 1

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_space[free_space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def pack_best_fit(
    pieces: DataFrame,
    capacity: int,
    open_bins: int = 4096,
    pieces_per_shard: int = 50_000,
) -> DataFrame:
    """Add `sequence_id` and `offset` to `pieces` (doc_id, piece, length), filling sequences without gaps.

    Placement depends only on those three columns, not on partitioning or retries; ties in length are
    broken by id. Duplicate rows and null ids are packed like any other row. Rows whose length is null
    or outside 1 to `capacity` get nulls, and empty input returns no rows.
    """
    if min(capacity, open_bins, pieces_per_shard) < 1:
        raise ValueError(
            "The capacity, the open bins and the pieces per shard must be at least 1."
        )
    staged, n_pieces = stage_and_count(
        pieces.select("doc_id", "piece", "length", pack_row())
    )
    n_shards = max(1, math.ceil(n_pieces / pieces_per_shard))
    n_waves = max(1, math.ceil(n_pieces / n_shards / open_bins))
    sharded = staged.withColumns(
        {
            "shard": pmod(xxhash64("doc_id", "piece", "length"), lit(n_shards)),
            "wave": pmod(F.hash("doc_id", "piece"), lit(n_waves)),
        }
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, bins = None, None
        for batch in batches:
            placements = np.full((2, len(batch)), -1)
            for index, (shard, length) in enumerate(
                zip(batch["shard"].to_pylist(), batch["length"].to_pylist())
            ):
                if shard != current_shard:
                    current_shard = shard
                    bins = OpenBins(capacity, open_bins)
                if length is not None and 0 < length <= capacity:
                    bin_id, offset = bins.place(length)
                    placements[:, index] = shard * _SEQUENCES_PER_SHARD + bin_id, offset
            sequence_ids, offsets = (
                pa.array(values, mask=values < 0) for values in placements
            )
            yield pa.record_batch(
                {"row": batch["row"], "sequence_id": sequence_ids, "offset": offsets}
            )

    sorted_pieces = sharded.repartition("shard").sortWithinPartitions(
        "shard", "wave", desc("length"), "doc_id", "piece"
    )
    schema = (
        StructType([staged.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed_pieces = sorted_pieces.select("shard", "length", "row").mapInArrow(
        pack_partition, schema
    )
    return unpack_with_outputs(
        packed_pieces, {"sequence_id": col("sequence_id"), "offset": col("offset")}
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build one row (sequence_id, token_ids, doc_ids, offsets) per sequence from packed `tokenize_into_pieces` output.

    The offsets mark where each document starts, for cross-document attention masking.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    return (
        packed_pieces.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate(
                "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
