"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

A text is represented by the mean embedding of its words' character n-grams (Joulin et al., EACL 2017).
The model is trained with stochastic gradient descent (SGD) on a bounded sample, then calibrated on
held-out rows by temperature scaling, with a lower temperature for longer texts. Predictions with a low
calibrated probability are rejected. Inference takes a single scan and a 4 MB broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from tillbook.llm.documents import pack_row, unpack_with_outputs
from tillbook.llm.words import (
    counts_to_offsets,
    dictionary_encode_words,
    sum_by_group,
    enumerate_groups,
    splitmix64,
    get_text_bytes,
    iter_text_slices,
)
from tillbook.plans.staging import stage_and_count

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000

_BUCKETS = 2**16
_DIMENSIONS = 16
_LONGEST_SUBWORD = 4
_BYTES_PER_SLICE = 2 * 2**20
_CALIBRATION_EVERY = 4
_EXCERPT_WORDS = (1, 2, 4, 8)
_MODEL_SCHEMA = (
    "languages array<string>, embeddings array<float>, weights array<float>, "
    "sharpness array<double>, half_length array<double>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. Logits for a text with n subwords are scaled by `sharpness * n / (n + half_length)`."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return uncalibrated logits and the subword count per text, embedding each distinct word only once."""
        vocabulary, word_ids, text_offsets = _extract_alphabetic_words(texts)
        buckets, word_offsets = _hash_subwords(vocabulary)
        subword_counts = sum_by_group(np.diff(word_offsets)[word_ids], text_offsets)
        embedding_sums = [
            sum_by_group(
                sum_by_group(dimension.take(buckets), word_offsets).take(word_ids),
                text_offsets,
            )
            for dimension in np.ascontiguousarray(self.embeddings.T)
        ]
        return (
            np.array(embedding_sums) / np.maximum(subword_counts, 1)
        ).T @ self.weights, subword_counts

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        return _softmax(
            logits
            * (
                self.sharpness
                * subword_counts
                / np.maximum(subword_counts + self.half_length, 1)
            )[:, None]
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely `language` and its calibrated probability (`score`) for each text."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if self.languages:
            probabilities = self.probabilities(*self.logits(texts))[has_letter]
            languages[has_letter] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letter] = probabilities.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["language", "score"]
        )


def fit_language_model(
    labelled: DataFrame,
    sample_rows: int = 4_000,
    sample_bytes: int = 32 * 2**20,
    epochs: int = 4,
    learning_rate: float = 0.3,
) -> LanguageModel:
    """Train on the full `text` and `lang` label of a sample capped at `sample_rows` rows and `sample_bytes` of text.

    The sample is balanced across languages and hash-based, so it is deterministic. Duplicate texts
    count once. Rows with a null or without any letters are ignored; if no rows remain, the model
    has no languages.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sample_batches := list(batches):
            model = _fit_on_sample(
                pa.Table.from_batches(sample_batches).sort_by("so_far"),
                epochs,
                learning_rate,
            )
            yield pa.record_batch(
                {name: [np.ravel(value)] for name, value in vars(model).items()}
            )

    # SGD is sequential, so train on the bounded sample in a single task and collect only the model.
    sample = _sample_balanced(labelled, sample_rows, sample_bytes).coalesce(1)
    model_table = sample.mapInArrow(fit_partition, _MODEL_SCHEMA).toArrow()
    languages, embeddings, weights, *calibration = (
        pc.list_flatten(column).to_numpy() for column in model_table.columns
    )
    matrices = embeddings.reshape(-1, _DIMENSIONS), weights.reshape(_DIMENSIONS, -1)
    return LanguageModel(tuple(languages), *matrices, *np.concatenate(calibration))


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.6
) -> DataFrame:
    """Add `lang_pred`, its calibrated probability `score`, and a `rejected` flag for scores below `min_score`.

    Predictions depend only on the full `text`, so duplicate rows get the same result. If the text is
    null or has no letters, or the model has no languages, the result is `und` with score 0. Ties go
    to the language that sorts first.
    """
    broadcast_params = documents.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("language string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker_model = LanguageModel(**broadcast_params.value)
        for texts in batches:
            for row_slice in iter_text_slices(texts, _BYTES_PER_SLICE):
                yield worker_model.predict(texts[row_slice])

    # Mark the UDF nondeterministic to block filter pushdown, which would classify every text twice.
    predict_udf = predict.asNondeterministic()
    predictions = documents.select(
        pack_row(), predict_udf(col("text").cast("string")).alias("found")
    )
    score = col("found.score")
    return unpack_with_outputs(
        predictions,
        {
            "lang_pred": col("found.language"),
            "score": score,
            "rejected": score < min_score,
        },
    )


def _sample_balanced(labelled: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    examples = labelled.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna(subset="lang")
    language_counts, n_languages = stage_and_count(examples.groupBy("lang").count())
    if n_languages > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has {n_languages} values, which cannot all be languages."
        )
    uniform_hash = xxhash64("text", "lang") / 2.0**64 + 0.5
    # `turn` is uniform from 0 to the language's row count, so a single threshold samples languages equally.
    candidates = examples.join(broadcast(language_counts), "lang").select(
        "lang", "text", (uniform_hash * col("count")).alias("turn")
    )
    is_eligible = col("text").rlike(r"\p{L}") & (octet_length("text") <= max_bytes // 8)
    sort_columns = ["turn", "lang", "text"]
    sample = (
        candidates.filter((col("turn") * n_languages <= max_rows) & is_eligible)
        .distinct()
        .orderBy(sort_columns)
        .limit(max_rows)
    )
    cumulative_bytes = F.sum(octet_length("text")).over(Window.orderBy(sort_columns))
    return sample.withColumn("so_far", cumulative_bytes).filter(
        col("so_far") <= max_bytes
    )


def _fit_on_sample(
    sample: pa.Table, epochs: int, learning_rate: float
) -> LanguageModel:
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    texts = sample["text"].combine_chunks()
    rng = np.random.default_rng(0)
    model = LanguageModel(
        tuple(languages),
        np.zeros((_BUCKETS, _DIMENSIONS), np.float32),
        rng.normal(0, _DIMENSIONS**-0.5, (_DIMENSIONS, len(languages))).astype(
            np.float32
        ),
    )
    is_held_out = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_held_out[
            np.flatnonzero(labels == label)[
                _CALIBRATION_EVERY - 1 :: _CALIBRATION_EVERY
            ]
        ] = True

    _run_sgd(
        model,
        list(_build_subword_bags(texts.filter(~is_held_out))),
        labels[~is_held_out],
        epochs,
        learning_rate,
        rng,
    )
    return (
        _calibrate_temperature(
            model, texts.filter(is_held_out), labels[is_held_out], rng
        )
        if is_held_out.any()
        else model
    )


def _extract_alphabetic_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    return dictionary_encode_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")
    )


def _hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets for the character 2- to 4-grams of each `<word>`, and per-word offsets into them."""
    padded_words = pc.binary_join_element_wise(
        "<", vocabulary.cast(pa.string()), ">", ""
    )
    lengths = pc.utf8_length(padded_words).to_numpy()
    code_points = np.frombuffer(
        get_text_bytes(padded_words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    word_ids, char_positions = enumerate_groups(lengths)
    effective_lengths = np.where(lengths > len("<>"), lengths, 0)
    ngram_sizes = np.arange(2, _LONGEST_SUBWORD + 1)

    buckets = np.empty((len(code_points), len(ngram_sizes)), np.int32)
    hashes = splitmix64(code_points)
    for column, ngram_size in enumerate(ngram_sizes):
        hashes = splitmix64(hashes + np.roll(code_points, 1 - ngram_size))
        buckets[:, column] = hashes % _BUCKETS
    valid_buckets = buckets[
        (effective_lengths[word_ids] - char_positions)[:, None] >= ngram_sizes
    ]
    return valid_buckets.astype(np.intp), counts_to_offsets(
        np.maximum(effective_lengths[:, None] - ngram_sizes + 1, 0).sum(axis=1)
    )


def _build_subword_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct subword buckets of each text with their relative frequencies."""
    for row_slice in iter_text_slices(texts, _BYTES_PER_SLICE):
        vocabulary, word_ids, text_offsets = _extract_alphabetic_words(texts[row_slice])
        buckets, word_offsets = _hash_subwords(vocabulary)
        buckets_by_word = pa.LargeListArray.from_arrays(
            word_offsets, buckets.astype(np.int32)
        )
        for start, end in zip(text_offsets, text_offsets[1:]):
            unique_buckets, counts = np.unique(
                buckets_by_word.take(word_ids[start:end]).values.to_numpy(),
                return_counts=True,
            )
            yield unique_buckets, (counts / counts.sum()).astype(np.float32)


def _run_sgd(
    model: LanguageModel,
    bags: list,
    labels: np.ndarray,
    epochs: int,
    learning_rate: float,
    rng: np.random.Generator,
) -> None:
    """Train `model` in place with per-example SGD on cross-entropy, decaying the learning rate linearly to zero."""
    shuffled_indices = np.concatenate(
        [rng.permutation(len(bags)) for _ in range(epochs)]
    )
    for index, step_size in zip(
        shuffled_indices,
        np.linspace(
            learning_rate, 0, len(shuffled_indices), endpoint=False, dtype=np.float32
        ),
    ):
        buckets, frequencies = bags[index]
        embeddings = model.embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ embeddings
        error = _softmax(mean_embedding @ model.weights)
        error[labels[index]] -= 1
        # Normalise the update so that the change in the mean embedding is independent of text length.
        model.embeddings[buckets] = embeddings - np.outer(
            frequencies / (frequencies @ frequencies),
            step_size * (model.weights @ error),
        )
        model.weights[:] -= (
            step_size
            * np.outer(mean_embedding, error)
            / (1 + mean_embedding @ mean_embedding)
        )


def _calibrate_temperature(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> LanguageModel:
    """Return the model with its temperature tuned by grid search on held-out texts and a short excerpt of each."""
    excerpts = []
    for text in texts:
        words = text.as_py().split()
        excerpt_length = rng.choice(_EXCERPT_WORDS)
        start = rng.integers(max(1, len(words) - excerpt_length + 1))
        excerpts.append(" ".join(words[start : start + excerpt_length]))
    examples = pa.concat_arrays([texts, pa.array(excerpts, texts.type)])
    slice_outputs = [
        model.logits(examples[row_slice])
        for row_slice in iter_text_slices(examples, _BYTES_PER_SLICE)
    ]
    logits, subword_counts = map(np.concatenate, zip(*slice_outputs))
    # Label smoothing with a pseudocount of one avoids overconfidence when every example is classified correctly.
    smoothing = 1 / (len(examples) + 1)
    targets = np.full(logits.shape, smoothing / len(model.languages))
    targets[np.arange(len(examples)), np.tile(labels, 2)] += 1 - smoothing

    grid = product(np.geomspace(0.1, 30, 24), [0.0, *np.geomspace(2, 1000, 10)])
    candidates = (
        replace(model, sharpness=sharpness, half_length=half_length)
        for sharpness, half_length in grid
    )
    return max(
        candidates,
        key=lambda candidate: (
            targets * np.log(candidate.probabilities(logits, subword_counts) + 1e-12)
        ).sum(),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
