"""Joins from a large, skewed fact table to a dimension table."""

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillbook.functions.columns import union_all
from tillbook.plans.probing import (
    get_broadcast_threshold,
    is_broadcastable,
    sample_distinct_rows,
    get_shuffle_partitions,
)

SALT = "_salt"

# Sample this many rows per shuffle partition, up to the sample size limit. A key is hot if it alone would
# fill a quarter of a partition, and is split into salt buckets that each fill at most a sixteenth.
_SAMPLE_ROWS_PER_PARTITION = 80
_HOT_KEY_SAMPLE_THRESHOLD = _SAMPLE_ROWS_PER_PARTITION // 4
_SAMPLE_ROWS_PER_SALT_BUCKET = _SAMPLE_ROWS_PER_PARTITION // 16
_BYTES_PER_BITMAP_WORD = 16


def skew_safe_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread: str = "order_id",
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Run `fact_df.join(dim_df, on, how)` with skew handling. Supports inner, left, semi and anti joins.

    If the dimension is within the session's broadcast threshold, this is a plain join. Otherwise, hot
    keys are salted using the `spread` column, which must vary within a key, and only those keys'
    dimension rows are replicated. Adaptive query execution alone is not enough: it does not split
    skewed partitions when one side is an aggregate on the join key.

    If `skew_of` is given, hot keys are detected there instead, so a chain of joins can sample its
    cheap base table rather than recompute the earlier joins.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(dim_df):
        return fact_df.join(dim_df, keys, how)
    return Salting.probed(fact_df if skew_of is None else skew_of, keys, spread).join(
        fact_df, dim_df, keys, how
    )


def prefilter_by_keys(df: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` is in `filter_df` if its keys can be broadcast; otherwise return `df` unchanged.

    An outer join or aggregation with a small feed shuffles the entire stored table. Prefiltering
    reduces that to a scan.
    """
    keys_df = filter_df.select(key).distinct()
    return (
        df.join(broadcast(keys_df), key, "left_semi")
        if is_broadcastable(keys_df)
        else df
    )


def sparse_join(
    fact_df: DataFrame, dim_df: DataFrame, key: str, how: str, *, spread: str
) -> DataFrame:
    """Run a `skew_safe_join` optimised for cases where most fact rows have no match.

    Rows ruled out by `split_by_key_filter` are scanned but not shuffled.
    """
    if is_broadcastable(dim_df):
        return fact_df.join(dim_df, key, how)
    candidates_df, unmatched_df = split_by_key_filter(fact_df, dim_df, key)
    joined_df = skew_safe_join(candidates_df, dim_df, key, how, spread=spread)
    return (
        union_all([joined_df, unmatched_df])
        if how in ("left", "left_anti")
        else joined_df
    )


def split_by_key_filter(
    df: DataFrame, filter_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches and definite non-matches with `filter_df` on `key`.

    If there are too many keys to broadcast, they are hashed into a bitmap (a single-hash Bloom filter) sized
    to the broadcast threshold. False positives increase as the bitmap fills, but there are no false negatives.
    Both DataFrames are read twice, so stage them if they are expensive to compute.
    """
    keys_df = filter_df.select(key)
    if is_broadcastable(keys_df):
        return df.join(keys_df, key, "left_semi"), df.join(keys_df, key, "left_anti")
    num_words = get_broadcast_threshold(df) // _BYTES_PER_BITMAP_WORD
    # Equal keys have the same hash only if both sides have the same data type.
    if num_words < 1 or df.schema[key].dataType != keys_df.schema[key].dataType:
        return df, df.limit(0)
    word_index = pmod(shiftright(xxhash64(key), 6), lit(num_words)).alias("_word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), xxhash64(key).bitwiseAND(63).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    joined_df = df.select("*", word_index).join(broadcast(bitmap_df), "_word", "left")
    might_match = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return joined_df.filter(might_match).select(df.columns), joined_df.filter(
        ~might_match
    ).select(df.columns)


@dataclass(frozen=True)
class Salting:
    """Salting strategy for a join's hot keys. `parts` is a SQL expression for each key's salt bucket count.

    Bucket counts are proportional to each key's row count, so salting adds at most 32 dimension
    rows per shuffle partition in total.
    """

    spread: str
    parts: str = "1"

    @classmethod
    def probed(cls, df: DataFrame, keys: Sequence[str], spread: str) -> "Salting":
        return cls.probed_together(df, [keys], spread)[0]

    @classmethod
    def probed_together(
        cls, df: DataFrame, key_sets: Sequence[Sequence[str]], spread: str
    ) -> list["Salting"]:
        """Build a `Salting` for each set of join keys from a single pass over the fact table `df`."""
        if is_broadcastable(df):
            return [cls(spread)] * len(key_sets)
        # Equal keys have the same hash only if both sides have the same data type.
        key_casts = (
            [f"try_cast({name} AS {dtype})" for name, dtype in df.select(*keys).dtypes]
            for keys in key_sets
        )
        key_hashes = [f"xxhash64({', '.join(keys)})" for keys in key_casts]
        hash_exprs = (
            f"{key_hash} AS key_{index}" for index, key_hash in enumerate(key_hashes)
        )
        hashed_df = df.selectExpr(*hash_exprs, f"xxhash64({spread}) AS spread")
        sample = sample_distinct_rows(
            hashed_df, _SAMPLE_ROWS_PER_PARTITION * get_shuffle_partitions(df)
        )
        return [
            cls(
                spread,
                _salt_bucket_count_sql(key_hash, Counter(row[index] for row in sample)),
            )
            for index, key_hash in enumerate(key_hashes)
        ]

    @property
    def has_hot_keys(self) -> bool:
        return self.parts != "1"

    def join(
        self,
        fact_df: DataFrame,
        dim_df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        if not self.has_hot_keys or is_broadcastable(dim_df):
            return fact_df.join(dim_df, list(keys), how)
        return (
            self.split(fact_df).join(self.repeat(dim_df), [*keys, SALT], how).drop(SALT)
        )

    def split(self, fact_df: DataFrame) -> DataFrame:
        """Assign each fact row to one of its key's salt buckets."""
        return fact_df.selectExpr("*", self.one_salt())

    def repeat(self, dim_df: DataFrame) -> DataFrame:
        """Replicate each dimension row across all of its key's salt buckets."""
        return dim_df.selectExpr("*", self.every_salt())

    def one_salt(self) -> str:
        return f"pmod(hash({self.spread}), {self.parts}) AS {SALT}"

    def every_salt(self) -> str:
        return f"explode(sequence(0, {self.parts} - 1)) AS {SALT}"


def _salt_bucket_count_sql(key_hash: str, sample_counts: Counter) -> str:
    hot_keys_by_buckets = defaultdict(list)
    for key, count in sorted(sample_counts.items()):
        if count >= _HOT_KEY_SAMPLE_THRESHOLD:
            hot_keys_by_buckets[
                2 ** (count // _SAMPLE_ROWS_PER_SALT_BUCKET).bit_length()
            ].append(f"{key}L")
    cases = [
        f"WHEN {key_hash} IN ({', '.join(keys)}) THEN {buckets}"
        for buckets, keys in hot_keys_by_buckets.items()
    ]
    return f"CASE {' '.join(cases)} ELSE 1 END" if cases else "1"
