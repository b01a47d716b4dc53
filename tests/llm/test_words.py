import re

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from tillbook.llm.vocabularies import WordCache
from tillbook.llm.words import WORD_PATTERN, Words


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aaaé\x00 \n", max_size=40), min_size=2))
def test_hashes_in_sliced_batch_are_equal_iff_words_are_equal(texts):
    expected = [re.findall(WORD_PATTERN, text or "") for text in texts[1:]]
    words = Words.of(pa.array(texts, pa.string())[1:])
    flat_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == list(map(len, expected))
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


@settings(deadline=None)
@given(
    st.lists(st.lists(st.text("ab", max_size=4), unique=True)),
    st.sampled_from([60, 10_000]),
)
def test_cache_is_correct_at_any_size_and_avoids_recomputation_within_capacity(
    batches, max_bytes
):
    cache = WordCache(pa.int32(), max_bytes)
    computed_words = []

    def compute_lengths(words):
        computed_words.extend(words.to_pylist())
        return pc.utf8_length(words)

    for words in batches:
        assert cache.values_of(
            pa.array(words, pa.string()), compute_lengths
        ).to_pylist() == list(map(len, words))
    assert max_bytes == 60 or len(computed_words) == len(set(computed_words))
