"""Extract words and word n-grams from Arrow text batches as NumPy arrays. Null texts are treated as empty."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE_BYTES = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Lookup table indicating whether each byte value is part of a word.
NON_WHITESPACE_MASK = bytes(byte not in WHITESPACE_BYTES for byte in range(256))

_BYTES_PER_SLICE = 2**20
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _BYTES_PER_SLICE
) -> Iterator[pa.RecordBatch]:
    """Split batches to hold at most `max_bytes` in the `text` column. An oversized text gets its own batch."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def iter_text_slices(
    texts: pa.Array, max_bytes: int = _BYTES_PER_SLICE
) -> Iterator[slice]:
    """Yield consecutive slices of `texts` of at most `max_bytes`. An oversized text gets its own slice."""
    _, offsets = get_text_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def get_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and the offsets that delimit each text."""
    binary_texts = (texts.fill_null("") if texts.null_count else texts).cast(
        pa.large_binary()
    )
    _, offsets_buffer, data = binary_texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def compute_byte_mask(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the sizes of contiguous groups."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - counts_to_offsets(counts)[groups]


def sum_by_group(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` between consecutive `offsets`, which must span the whole array. Empty groups sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the sliding window of `size` values starting at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    weights = splitmix64(np.arange(1, size + 1, dtype=np.uint64)) | 1
    return splitmix64(
        sum(
            padded[shift : shift + len(hashes)] * weight
            for shift, weight in enumerate(weights)
        )
    )


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, each word's vocabulary index, and the offsets that delimit each text's words.

    Leading or trailing whitespace yields an empty word. Texts are tokenised one small slice at a time
    to limit memory use.
    """
    vocabularies, indices, counts = [], [], []
    for row_slice in iter_text_slices(texts):
        word_lists = pc.ascii_split_whitespace(texts[row_slice])
        encoded = word_lists.flatten().dictionary_encode()
        vocabularies.append(encoded.dictionary)
        indices.append(encoded.indices.to_numpy().copy())
        counts.append(word_lists.value_lengths().fill_null(0).to_numpy())
    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    for slice_indices, start in zip(
        indices, counts_to_offsets(list(map(len, vocabularies)))
    ):
        slice_indices[:] = merged.indices.to_numpy()[start:][slice_indices]
    return (
        merged.dictionary,
        np.concatenate(indices),
        counts_to_offsets(np.concatenate(counts)),
    )


@dataclass(frozen=True)
class Words:
    """Tokenised texts. Word i is `data[starts[i]:ends[i]]`; text t spans words `bounds[t]:bounds[t + 1]`."""

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_byte_mask: bytes = NON_WHITESPACE_MASK
    ) -> "Words":
        data, byte_bounds = get_text_bytes(texts)
        in_word = compute_byte_mask(data, word_byte_mask)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[byte_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing it in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        block_counts = (self.ends - self.starts + 7) // 8
        word_index, block_index = enumerate_groups(block_counts)
        block_start = self.starts[word_index] + 8 * block_index
        remaining_bytes = self.ends[word_index] - block_start
        blocks = (
            uint64_view[block_start] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return sum_by_group(
            splitmix64(splitmix64(blocks) + remaining_bytes.view(np.uint64)),
            counts_to_offsets(block_counts),
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, position within the text and first word index of each n-gram of `size` words."""
        text_index, position = enumerate_groups(np.maximum(self.counts - size + 1, 0))
        return text_index, position.astype(np.int32), self.bounds[text_index] + position
