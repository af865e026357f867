"""Language identification with averaged subword embeddings (Joulin et al., 2017).

The byte n-grams of each word are hashed into an embedding table, mean-pooled over the whole text
and passed to a linear softmax classifier. The temperature depends on the subword count, since short
texts provide less evidence, and is calibrated on held-out examples along with a rejection
threshold.
"""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays, pmod, when, xxhash64

from eventpulse.llm.arrays import lengths_to_offsets, find_segment_indices
from eventpulse.llm.calibration import find_precision_threshold
from eventpulse.llm.chunks import (
    with_chunk_columns,
    broadcast_object,
    map_chunks,
    get_utf8_texts,
)
from eventpulse.llm.words import encode_plain_words

UNDETERMINED = "und"

_BUCKET_BITS = 17
_SUBWORD_BYTES = (2, 3, 4)
# Number of subwords per training example, sampled at even intervals across the text.
_SUBWORD_SAMPLE_SIZE = 256
_PARTIAL_SAMPLE_SIZES = (4, 16, 64, _SUBWORD_SAMPLE_SIZE)
_BATCH_SIZE = 32


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    # Logits are scaled by sharpness * subword_counts / (subword_counts + doubt).
    sharpness: float = 1.0
    doubt: float = 1.0
    threshold: float = np.inf

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        return _softmax(
            logits
            * (self.sharpness * subword_counts / (subword_counts + self.doubt))[:, None]
        )

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language and its probability for each text."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        subwords = _Subwords(texts)
        # Averaging commutes with the linear layer, so average whichever table has fewer columns.
        if len(self.languages) < len(self.output):
            logits = subwords.average(self.embeddings @ self.output)
        else:
            logits = subwords.average(self.embeddings) @ self.output
        probabilities = self.probabilities(logits, subwords.per_text)
        return np.array(self.languages)[
            probabilities.argmax(axis=1)
        ], probabilities.max(axis=1)


def train_language_model(
    labelled_df: DataFrame,
    max_examples: int = 20_000,
    embedding_dim: int = 16,
    steps: int = 1_500,
    precision: float = 0.99,
) -> LanguageModel:
    """Train a classifier on `text` and `lang`, ignoring rows with a null language or no letters.

    Samples at most `max_examples` rows (1 KB each) by text hash, roughly balanced across languages.
    One fifth is held out to calibrate the temperature and the score threshold above which
    predictions reach the target `precision`. The result is independent of row order. If there are
    no usable rows, returns a model with no languages.
    """
    examples = _sample_examples(labelled_df, max_examples)
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    samples = (
        examples["draws"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _SUBWORD_SAMPLE_SIZE)
    )
    rng = np.random.default_rng(0)
    samples = rng.permuted(samples, axis=1)

    holdout_mask = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        holdout_mask[np.flatnonzero(labels == label)[4::5]] = True
    # Zero-initialize the embeddings so subwords unseen in training do not favor any language.
    model = LanguageModel(
        tuple(languages),
        embeddings=np.zeros((1 << _BUCKET_BITS, embedding_dim), np.float32),
        output=rng.normal(size=(embedding_dim, len(languages))).astype(np.float32),
    )
    if not model.languages:
        return model
    _run_sgd(model, samples[~holdout_mask], labels[~holdout_mask], steps, rng)
    calibration_mask = holdout_mask if holdout_mask.any() else ~holdout_mask
    subword_counts = examples["subwords"].to_numpy()
    return _calibrate(
        model,
        samples[calibration_mask],
        subword_counts[calibration_mask],
        labels[calibration_mask],
        precision,
    )


def identify_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its probability `score`, and a `rejected` flag for low-confidence rows.

    Uses only the full `text` column and returns one row per input row. Ties are broken by language
    name. Null texts and texts without letters get `und` with score 0, as do all texts if the model
    has no languages. Existing columns are preserved unless an output column has the same name.
    """
    broadcast_model = broadcast_object(docs_df.sparkSession, model)

    def predict_chunk(chunk: pa.RecordBatch) -> dict:
        return dict(
            zip(
                ("lang_pred", "score"),
                broadcast_model.value.predict(get_utf8_texts(chunk)),
            )
        )

    predictions_df = with_chunk_columns(
        docs_df, "lang_pred string, score double", predict_chunk
    ).withColumns(
        {
            "lang_pred": when(_has_letter(), col("lang_pred")).otherwise(UNDETERMINED),
            "score": when(_has_letter(), col("score")).otherwise(0.0),
        }
    )
    return predictions_df.withColumn("rejected", col("score") <= model.threshold)


class _Subwords:
    """Hashed subword features for a batch of texts, computed once per distinct word."""

    def __init__(self, texts: list[bytes]):
        vocabulary, self._words, self._text_bounds = encode_plain_words(texts)
        joined_words = b" ".join(
            [b"", *vocabulary.to_numpy(zero_copy_only=False), b"   "]
        )
        self._buckets, self._word_bounds = _hash_subwords(
            np.frombuffer(joined_words, np.uint8)
        )
        self._before_word = lengths_to_offsets(np.diff(self._word_bounds)[self._words])
        self.per_text = np.diff(self._before_word[self._text_bounds])

    def average(self, table: np.ndarray) -> np.ndarray:
        """Mean-pool the rows of `table` over each text's subwords, or return zeros if it has none."""
        sums = np.zeros((len(self.per_text), table.shape[1]))
        has_subwords = self.per_text > 0
        for index, column in enumerate(np.ascontiguousarray(table.T)):
            word_sums = np.add.reduceat(
                column[self._buckets], self._word_bounds[:-1], dtype=float
            )
            sums[has_subwords, index] = np.add.reduceat(
                word_sums[self._words], self._text_bounds[:-1][has_subwords]
            )
        return sums / np.maximum(self.per_text, 1)[:, None]

    def draw(self, sample_size: int) -> np.ndarray:
        """Sample `sample_size` evenly spaced subwords per text. Each text must contain a word."""
        text_offsets = self._before_word[self._text_bounds[:-1]]
        positions = (
            text_offsets[:, None]
            + np.arange(sample_size) * self.per_text[:, None] // sample_size
        )
        word_indices = find_segment_indices(self._before_word, positions)
        offsets_in_word = positions - self._before_word[word_indices]
        return self._buckets[
            self._word_bounds[self._words[word_indices]] + offsets_in_word
        ]


def _hash_subwords(joined_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash buckets of space-delimited words and each word's offsets into them.

    An n-gram may start or end with a delimiting space but never has one in the middle.
    """
    num_positions = len(joined_words) - max(_SUBWORD_BYTES)
    code = joined_words[:num_positions].astype(np.uint32)
    within_word = np.ones(num_positions, bool)
    codes, valid_masks = [], []
    for ngram_size in _SUBWORD_BYTES:
        last_bytes = joined_words[ngram_size - 1 : num_positions + ngram_size - 1]
        code = code << 8 | last_bytes
        codes.append(code)
        valid_masks.append(within_word)
        within_word = within_word & (last_bytes != ord(" "))
    codes = np.column_stack(codes)[np.column_stack(valid_masks)]
    buckets = codes * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
    word_starts = np.flatnonzero(joined_words[: num_positions + 1] == ord(" "))
    return (
        buckets.astype(np.intp),
        lengths_to_offsets(np.sum(valid_masks, axis=0))[word_starts],
    )


def _has_letter() -> Column:
    return col("text").cast("string").rlike(r"\p{L}")


def _sample_examples(labelled_df: DataFrame, max_examples: int) -> pa.Table:
    """Return a stratified sample of up to `max_examples` fixed-size examples in text-hash order."""
    non_null_df = labelled_df.select("text", col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    lang_counts = dict(non_null_df.groupBy("lang").count().take(max_examples + 1))
    if len(lang_counts) > max_examples:
        raise ValueError(f"{max_examples} examples are fewer than the languages")
    examples_per_lang = max_examples // max(len(lang_counts), 1)
    lang_count_map = map_from_arrays(
        lit(list(lang_counts)), lit(list(lang_counts.values()))
    )
    hashed_df = non_null_df.filter(_has_letter()).withColumn("lot", xxhash64("text"))
    lang_count = lang_count_map.cast("map<string, bigint>")[col("lang")]
    sampled_df = hashed_df.filter(pmod("lot", lang_count) < examples_per_lang)

    def extract_features(chunk: pa.RecordBatch) -> dict:
        subwords = _Subwords(get_utf8_texts(chunk))
        return {
            "lot": chunk["lot"],
            "lang": chunk["lang"],
            "subwords": subwords.per_text,
            "draws": list(subwords.draw(_SUBWORD_SAMPLE_SIZE).astype(np.int32)),
        }

    schema = "lot bigint, lang string, subwords bigint, draws array<int>"
    examples_df = map_chunks(sampled_df, schema, extract_features).dropDuplicates(
        ["lot", "lang"]
    )
    return examples_df.orderBy("lot", "lang").limit(max_examples).toArrow()


def _run_sgd(
    model: LanguageModel,
    samples: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train `model` in place with SGD on cross-entropy loss and linear learning rate decay.

    Each step uses a random number of subwords per example to make the model robust to short texts.
    """
    embeddings = model.embeddings
    output_weights = model.output
    dim_indices = np.arange(len(output_weights))
    for learning_rate in np.linspace(0.3, 0, steps, endpoint=False, dtype=np.float32):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        buckets = samples[
            batch_indices[:, None],
            rng.integers(_SUBWORD_SAMPLE_SIZE, size=rng.integers(8, 96)),
        ]
        hidden = embeddings[buckets].mean(axis=1)
        errors = _softmax(hidden @ output_weights)
        errors[np.arange(_BATCH_SIZE), labels[batch_indices]] -= 1
        gradients = np.repeat(
            errors @ output_weights.T / buckets.shape[1], buckets.shape[1], axis=0
        )
        flat_indices = buckets.reshape(-1, 1) * len(dim_indices) + dim_indices
        np.add.at(
            embeddings.reshape(-1),
            flat_indices.ravel(),
            -learning_rate * gradients.ravel(),
        )
        output_weights -= learning_rate * hidden.T @ errors / _BATCH_SIZE


def _calibrate(
    model: LanguageModel,
    samples: np.ndarray,
    subword_counts: np.ndarray,
    labels: np.ndarray,
    precision: float,
) -> LanguageModel:
    """Fit the temperature and rejection threshold on examples truncated to several lengths."""
    hidden = [
        [model.embeddings[row[:n]].mean(axis=0) for row in samples]
        for n in _PARTIAL_SAMPLE_SIZES
    ]
    logits = np.concatenate(hidden) @ model.output
    truncated_counts = np.concatenate(
        [np.minimum(subword_counts, n) for n in _PARTIAL_SAMPLE_SIZES]
    )
    labels = np.tile(labels, len(_PARTIAL_SAMPLE_SIZES))

    def compute_log_loss(candidate: LanguageModel) -> float:
        true_label_probs = candidate.probabilities(logits, truncated_counts)[
            np.arange(len(labels)), labels
        ]
        return -np.log(true_label_probs + 1e-9).mean()

    param_grid = product(np.geomspace(0.25, 16, 13), np.geomspace(1, 256, 9))
    best_model = min(
        (replace(model, sharpness=a, doubt=b) for a, b in param_grid),
        key=compute_log_loss,
    )
    scores = best_model.probabilities(logits, truncated_counts).max(axis=1)
    threshold = find_precision_threshold(
        scores, logits.argmax(axis=1) == labels, precision
    )
    return replace(best_model, threshold=threshold)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)
