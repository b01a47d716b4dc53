"""Helpers for loading tokenizer files and caching per-word tokenization results."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

MAX_FILE_BYTES = 64 * 2**20

Built = TypeVar("Built")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(path: str) -> str:
    """Read a `tokenizers` file as JSON text, raising `ValueError` if it is too large to broadcast."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file.")
    return Path(path).read_text(encoding="utf-8")


def cache_per_worker(
    spark: SparkSession, definition: str, factory: Callable[[str], Built]
) -> Callable[[], Built]:
    """Return a getter for tasks that lazily calls `factory(definition)`. Each Python worker caches the result for this job."""
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_or_create() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["definition"])
        return broadcast.value["built"]

    return get_or_create


class WordCache:
    """Cache of per-word values. When it exceeds `max_bytes`, all entries not used by the latest call are evicted."""

    def __init__(self, value_type: pa.DataType, max_bytes: int = 32 * 2**20):
        self._known = pa.table(
            {"word": pa.array([], pa.string()), "value": pa.array([], value_type)}
        )
        self._max_bytes = max_bytes

    def values_of(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the value for each of `words`, which must be distinct. Only cache misses are passed to `compute`."""
        words = words.cast(pa.string())
        word_indices = pc.index_in(self._known["word"], words)
        hit_indices = word_indices.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices] = False
        new_words = words.filter(is_miss)
        new_entries = pa.table(
            [new_words, compute(new_words)], schema=self._known.schema
        )

        requested_entries = pa.concat_tables(
            [self._known.filter(word_indices.is_valid()), new_entries]
        )
        all_entries = pa.concat_tables([self._known, new_entries])
        self._known = (
            all_entries if all_entries.nbytes <= self._max_bytes else requested_entries
        )
        return (
            requested_entries["value"]
            .combine_chunks()
            .take(np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_miss)])))
        )
