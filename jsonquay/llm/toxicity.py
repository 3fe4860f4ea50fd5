"""Score texts for toxicity with a sentence-level string-kernel SVM.

The kernel between two sentences is the sum of a subsequence kernel over all their word pairs. It
is approximated by the Nystroem method with landmark words, so a sentence's margin is a bias plus
a weight per word, and each task computes that weight once per distinct word.

Punctuation inside a word is ignored and s p a c e d letters are joined. Inserted letters are
handled by the kernel, as the training data is augmented with such obfuscations.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from random import Random
from string import ascii_lowercase, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from jsonquay.functions.sql import aliased_columns
from jsonquay.llm import arrays
from jsonquay.llm.fitting import fit_logistic, fit_svm, sigmoid
from jsonquay.llm.string_kernel import Landmarks
from jsonquay.llm.tasks import as_text, map_texts, text_batch_slices
from jsonquay.llm.words import Words, encode_utf8, split_words
from jsonquay.scratch import materialize

# Longer words and sentences are split into chunks.
_MAX_WORD_BYTES = 48
_MAX_SENTENCE_WORDS = 32

# A sentence whose words all have zero weight lies on the margin of the clean class.
_BIAS = -1.0
_MAX_WORD_WEIGHT = 2.5
_SVM_COST = 3.0
_MINING_ROUNDS = 2
_SENTENCES_PER_ROUND = 2000
_OBFUSCATIONS_PER_TERM = 24
_WORDS_PER_BATCH = 512
_CACHE_BITS = 21

# Calibration coefficients that give every text a score of 0.
_NEVER_TOXIC_CALIBRATION = (-np.inf, 0, 0)

_SAMPLE_SCHEMA = pa.schema(
    {"chance": pa.int64(), "text": pa.string(), "toxic": pa.bool_()}
)
_DOUBLE_ARRAY = pa.list_(pa.float64())
_MODEL_SCHEMA = pa.schema(
    {
        "words": pa.list_(pa.string()),
        "weights": _DOUBLE_ARRAY,
        "calibration": _DOUBLE_ARRAY,
    }
)


@dataclass(frozen=True)
class Sentences:
    """Texts encoded as vocabulary ``codes``, with words per sentence and sentences per text."""

    codes: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A trained SVM and the logistic ``calibration`` that maps sentence margins to a score."""

    landmarks: Landmarks
    coefficients: np.ndarray
    calibration: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that each text is toxic. NULL is scored as an empty text."""
        return map_texts(Scorer(self), "double", text)

    def word_weights(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's contribution to the sentence margin.

        Weights are non-negative, so benign words cannot mask a toxic one.
        """
        parts = [
            rows @ self.coefficients
            for rows in _word_kernel_rows(self.landmarks, words)
        ]
        # Floating-point error varies with batch size, so round to keep scores deterministic.
        return np.concatenate([np.zeros(0), *parts]).clip(0, _MAX_WORD_WEIGHT).round(6)


class Scorer:
    """Scores Arrow arrays of texts, caching word weights in a fixed-size hash table."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.hashes = self.weights = None

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self.hashes is None:
            self.hashes = np.zeros(1 << _CACHE_BITS, np.uint64)
            self.weights = np.zeros(1 << _CACHE_BITS)
        words, lengths, counts = _split_sentences(texts)
        hashes = words.hashes()
        slots = (hashes >> 64 - _CACHE_BITS).view(np.int64)
        weights = self.weights[slots]
        misses = np.flatnonzero(self.hashes[slots] != hashes)
        vocabulary, codes = _build_vocabulary(words, hashes, misses)
        weights[misses] = self.model.word_weights(vocabulary)[codes]
        self.hashes[slots[misses]], self.weights[slots[misses]] = (
            hashes[misses],
            weights[misses],
        )
        margins = _BIAS + arrays.sum_lists(weights, lengths)
        return pa.array(
            sigmoid(_calibration_features(margins, counts) @ self.model.calibration)
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_landmarks: int = 192,
    sample_rows: int = 3000,
    sample_bytes: int = 8 << 20,
) -> ToxicityModel:
    """Train on the documents or single sentences that have a ``label`` of 0 or 1 in ``labels``.

    Uses a pseudorandom sample of whole texts, limited to ``sample_rows`` texts and
    ``sample_bytes`` bytes per class. Rows with a NULL id or label are ignored, texts are
    deduplicated, and conflicting labels resolve to 1. If no word distinguishes the toxic texts,
    the model scores every text as 0.
    """
    valid_labels = (
        labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(*aliased_columns(toxic="max(label) = 1"))
    )
    toxic, clean = (
        valid_labels.where(class_filter)
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_rows)
        for class_filter in ("toxic", "NOT toxic")
    )
    labeled_texts = materialize(
        docs.select("doc_id", as_text("text").alias("text"))
        .join(F.broadcast(toxic.union(clean)), "doc_id")
        .where(F.octet_length("text") <= sample_bytes)
        .groupBy("text")
        .agg(*aliased_columns(toxic="max(toxic)"))
    )
    window = "OVER (PARTITION BY toxic ORDER BY xxhash64(text))"
    within_budget = labeled_texts.selectExpr(
        "xxhash64(text) AS chance", f"sum(octet_length(text)) {window} AS so_far"
    ).where(F.col("so_far") <= sample_bytes)
    sample = labeled_texts.join(
        F.broadcast(within_budget), F.expr("chance = xxhash64(text)")
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(
            (batch.cast(_SAMPLE_SCHEMA) for batch in batches), _SAMPLE_SCHEMA
        )
        table = table.sort_by("chance")
        model = fit_toxicity(
            table["text"].combine_chunks(), table["toxic"].to_numpy(), max_landmarks
        )
        parts = (model.landmarks.words, model.coefficients, model.calibration)
        yield pa.record_batch([[list(part)] for part in parts], schema=_MODEL_SCHEMA)

    model_df = (
        sample.select(*_SAMPLE_SCHEMA.names)
        .coalesce(1)
        .mapInArrow(fit, from_arrow_schema(_MODEL_SCHEMA))
    )
    ((words, coefficients, calibration),) = model_df.collect() or [
        ([], [], _NEVER_TOXIC_CALIBRATION)
    ]
    return ToxicityModel(
        Landmarks.of(words), np.array(coefficients), np.array(calibration)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose text scores below the threshold, preserving all columns."""
    return docs.where(model.score() < threshold)


def fit_toxicity(
    texts: pa.Array, is_toxic: np.ndarray, max_landmarks: int = 192
) -> ToxicityModel:
    """Fit the model to an in-memory sample.

    Every sentence of a clean text is labeled clean. A sentence of a toxic text is labeled toxic
    if it contains one of the most discriminative words, and is otherwise left unlabeled.
    The landmarks are those words plus benign words found by hard negative mining.
    """
    vocabulary, sentences = _encode_sample(texts)
    in_toxic_text = np.repeat(is_toxic, sentences.counts)
    toxic_codes = _select_discriminative_words(
        sentences, is_toxic, len(vocabulary), max_landmarks // 2
    )
    if not len(toxic_codes):
        return ToxicityModel(
            Landmarks.of([]), np.zeros(0), np.array(_NEVER_TOXIC_CALIBRATION)
        )
    has_toxic_word = (
        arrays.sum_lists(np.isin(sentences.codes, toxic_codes), sentences.lengths) > 0
    )
    rng = np.random.default_rng(0)
    positives = rng.permutation(np.flatnonzero(has_toxic_word & in_toxic_text))
    positives = positives[:_SENTENCES_PER_ROUND]
    clean = rng.permutation(np.flatnonzero(~in_toxic_text))
    clean_freq = np.bincount(
        _select_sentences(sentences, clean).codes, minlength=len(vocabulary)
    )
    clean_freq[toxic_codes] = 0
    obfuscations = _generate_obfuscations([vocabulary[code] for code in toxic_codes])

    negatives = clean[:_SENTENCES_PER_ROUND]
    hardness = clean_freq
    benign_codes = np.zeros(0, np.int64)
    for rounds_left in range(_MINING_ROUNDS, -1, -1):
        quota = (max_landmarks - len(toxic_codes) - len(benign_codes)) // (
            2 * rounds_left + 1
        )
        hardest_codes = np.argsort(-hardness, kind="stable")[:quota]
        benign_codes = np.union1d(
            benign_codes, hardest_codes[hardness[hardest_codes] > 0]
        )
        landmarks = Landmarks.of(
            [vocabulary[code] for code in np.r_[toxic_codes, benign_codes]]
        )
        train_set = _select_sentences(sentences, np.r_[positives, negatives])
        rows = np.vstack(
            [
                *_word_kernel_rows(landmarks, obfuscations),
                _sentence_kernel_rows(landmarks, vocabulary, train_set),
            ]
        )
        model = _fit_nystrom_svm(
            landmarks, rows, np.arange(len(rows)) < len(obfuscations) + len(positives)
        )
        weights = model.word_weights(vocabulary)
        margins = _BIAS + arrays.sum_lists(weights[sentences.codes], sentences.lengths)
        hard_negatives = clean[
            np.argsort(-margins[clean], kind="stable")[:_SENTENCES_PER_ROUND]
        ]
        negatives = np.union1d(negatives, hard_negatives)
        hardness = np.sqrt(clean_freq) * np.maximum(weights, 0) ** 3
        hardness[benign_codes] = 0

    # Append an empty clean text to anchor the calibration curve at zero toxic sentences.
    features = _calibration_features(margins, np.r_[sentences.counts, 0])
    return replace(
        model, calibration=fit_logistic(features, np.r_[is_toxic, 0.0], penalty=0.1)
    )


def _split_sentences(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the words without ASCII punctuation, words per sentence, and sentences per text."""
    terminator_table = bytes.maketrans(b"!?", b"..")
    punctuation_bytes = punctuation.encode()
    lines = [
        text.translate(terminator_table)
        .replace(b". ", b"\n")
        .translate(None, punctuation_bytes)
        for text in encode_utf8(texts)
    ]
    words = _limit_word_length(_join_spaced_letters(split_words(lines)))
    line_ends = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    bounds = arrays.distinct(np.r_[0, np.searchsorted(words.starts, line_ends)])
    chunk_counts = -(-np.diff(bounds) // _MAX_SENTENCE_WORDS)
    first_words = np.repeat(
        bounds[:-1], chunk_counts
    ) + _MAX_SENTENCE_WORDS * arrays.concat_ranges(0, chunk_counts)
    counts = np.diff(np.searchsorted(words.starts[first_words], words.bounds))
    return words, np.diff(first_words, append=len(words.starts)), counts


def _join_spaced_letters(words: Words) -> Words:
    is_single_byte = words.ends - words.starts == 1
    pairs = np.flatnonzero(
        is_single_byte[:-1] & is_single_byte[1:] & (np.diff(words.starts) == 2)
    )
    pairs = pairs[np.frombuffer(words.data, np.uint8)[words.ends[pairs]] == ord(" ")]
    starts = np.delete(words.starts, pairs + 1)
    ends = np.delete(words.ends, pairs)
    return replace(words, starts=starts, ends=ends)


def _limit_word_length(words: Words) -> Words:
    long_words = np.flatnonzero(words.ends - words.starts > _MAX_WORD_BYTES)
    split_counts = (
        words.ends[long_words] - words.starts[long_words] - 1
    ) // _MAX_WORD_BYTES
    word_idx = np.repeat(long_words, split_counts)
    splits = words.starts[word_idx] + _MAX_WORD_BYTES * arrays.concat_ranges(
        1, split_counts
    )
    starts = np.insert(words.starts, word_idx + 1, splits)
    ends = np.insert(words.ends, word_idx, splits)
    return replace(words, starts=starts, ends=ends)


def _build_vocabulary(
    words: Words, hashes: np.ndarray, indices: np.ndarray
) -> tuple[list[str], np.ndarray]:
    """Dictionary-encode the words at ``indices``, returning the vocabulary and each word's code.

    Vocabulary entries are lowercased and stripped to letters and digits.
    """
    unique_hashes, codes = arrays.factorize(hashes[indices])
    examples = np.empty(len(unique_hashes), np.int64)
    examples[codes] = indices
    lengths = words.ends[examples] - words.starts[examples] + 1
    content = np.frombuffer(words.data, np.uint8)[
        arrays.concat_ranges(words.starts[examples], lengths)
    ]
    content[np.cumsum(lengths) - 1] = ord("\n")
    text = content.tobytes().decode(errors="ignore").lower()
    return re.sub(r"[^\w\n]+", "", text).split("\n")[:-1], codes


def _encode_sample(texts: pa.Array) -> tuple[list[str], Sentences]:
    vocabulary: dict[str, int] = {}
    parts = [(np.zeros(0, np.int32),) * 3]
    for batch in text_batch_slices(texts):
        words, lengths, counts = _split_sentences(texts[batch])
        batch_vocabulary, codes = _build_vocabulary(
            words, words.hashes(), np.arange(len(words.starts))
        )
        global_codes = [
            vocabulary.setdefault(word, len(vocabulary)) for word in batch_vocabulary
        ]
        parts.append((np.array(global_codes, np.int32)[codes], lengths, counts))
    return list(vocabulary), Sentences(*map(np.concatenate, zip(*parts)))


def _select_sentences(sentences: Sentences, indices: np.ndarray) -> Sentences:
    lengths = sentences.lengths[indices]
    positions = arrays.concat_ranges(
        arrays.offsets(sentences.lengths)[indices], lengths
    )
    return Sentences(sentences.codes[positions], lengths, np.ones_like(lengths))


def _select_discriminative_words(
    sentences: Sentences, is_toxic: np.ndarray, vocab_size: int, max_words: int
) -> np.ndarray:
    """Greedily select words that cover the toxic texts and are rare in clean texts.

    A text is down-weighted each time it is covered, so rare words shared by one cluster of
    near-duplicates do not displace the actual toxic words.
    """
    text_per_token = arrays.parent_indices(
        arrays.sum_lists(sentences.lengths, sentences.counts)
    )
    text_idx, word_idx = np.divmod(
        arrays.distinct(text_per_token * vocab_size + sentences.codes),
        max(vocab_size, 1),
    )
    doc_freq = np.bincount(word_idx, minlength=vocab_size)
    text_idx, word_idx = text_idx[is_toxic[text_idx]], word_idx[is_toxic[text_idx]]
    toxic_freq = np.bincount(word_idx, minlength=vocab_size)
    prior = toxic_freq.sum() / max(doc_freq.sum(), 1)
    # Weight short texts higher, since each of their words is more likely to explain the label.
    text_weights = 1 / np.log2(2 + np.bincount(text_idx, minlength=len(is_toxic)))
    # Discount words seen in only a few toxic texts, where they may occur by chance.
    confidence = toxic_freq / (doc_freq + 1) / (1 + 100 * prior**toxic_freq)
    is_discriminative = (
        (doc_freq - toxic_freq) * prior * 20 < toxic_freq * (1 - prior)
    )[word_idx]
    text_idx = text_idx[is_discriminative]
    word_idx = word_idx[is_discriminative]
    candidates, word_idx = np.unique(word_idx, return_inverse=True)
    min_gain = text_weights[is_toxic].mean() * 0.4 if is_toxic.any() else 0
    selected = []
    while len(word_idx) and len(selected) < max_words:
        gains = (
            np.bincount(word_idx, text_weights[text_idx], len(candidates))
            * confidence[candidates]
        )
        if gains.max() < min_gain:
            break
        covered = word_idx == gains.argmax()
        selected.append(candidates[gains.argmax()])
        text_weights[text_idx[covered]] *= 1 - 0.6 * confidence[selected[-1]]
        text_idx = text_idx[~covered]
        word_idx = word_idx[~covered]
    return np.array(selected, np.int64)


def _generate_obfuscations(terms: Sequence[str]) -> list[str]:
    """Generate variants of the terms with one inserted letter, used as toxic one-word sentences."""
    rng = Random(0)
    return [
        term[:position]
        + rng.choice([term[position], *ascii_lowercase])
        + term[position:]
        for term in terms
        if len(term) > 3
        for position in rng.choices(range(1, len(term)), k=_OBFUSCATIONS_PER_TERM)
    ]


def _word_kernel_rows(
    landmarks: Landmarks, words: Sequence[str]
) -> Iterator[np.ndarray]:
    """Yield batches of rows that concatenate two word-to-landmark kernels.

    The wide kernel matches obfuscations, and the narrow one separates similarly spelled words.
    """
    for start in range(0, len(words), _WORDS_PER_BATCH):
        wide = np.square(
            np.square(landmarks.similarities(words[start : start + _WORDS_PER_BATCH]))
        )
        yield np.hstack([wide, np.square(np.square(wide))])


def _sentence_kernel_rows(
    landmarks: Landmarks, vocabulary: Sequence[str], sentences: Sentences
) -> np.ndarray:
    """Compute the kernel between each sentence and the landmarks."""
    rows = np.zeros((len(sentences.lengths), 2 * len(landmarks.words)), np.float32)
    bounds = arrays.offsets(sentences.lengths)
    for batch in arrays.batch_slices(sentences.lengths, 16 * _WORDS_PER_BATCH):
        codes = sentences.codes[bounds[batch.start] : bounds[batch.stop]]
        unique_codes, codes = np.unique(codes, return_inverse=True)
        kernel = np.vstack(
            [*_word_kernel_rows(landmarks, [vocabulary[code] for code in unique_codes])]
        )
        starts = bounds[batch] - bounds[batch.start]
        lengths = sentences.lengths[batch]
        for position in range(lengths.max()):
            long_enough = np.flatnonzero(lengths > position)
            rows[batch.start + long_enough] += kernel[
                codes[starts[long_enough] + position]
            ]
    return rows


def _fit_nystrom_svm(
    landmarks: Landmarks, rows: np.ndarray, labels: np.ndarray
) -> ToxicityModel:
    """Fit an SVM on Nystroem features.

    The features are the kernel rows times the inverse square root of the landmark Gram matrix.
    """
    count = len(landmarks.words)
    landmark_rows = np.vstack(
        [rows[:0], *_word_kernel_rows(landmarks, landmarks.words)]
    )
    gram = np.zeros((2 * count, 2 * count))
    gram[:count, :count], gram[count:, count:] = (
        landmark_rows[:, :count],
        landmark_rows[:, count:],
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    whitening = eigenvectors / np.sqrt(np.maximum(eigenvalues, 1e-4))
    weights = fit_svm(rows @ whitening.astype(np.float32), labels, _SVM_COST, _BIAS)
    return ToxicityModel(landmarks, whitening @ weights, np.zeros(0))


def _calibration_features(margins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build per-text calibration features: intercept, total and length-normalized toxicity."""
    # Use softplus so that sentences just below the decision boundary still raise the score.
    total = (
        arrays.sum_lists(
            np.logaddexp(0, 6 * margins) - np.logaddexp(0, 6 * _BIAS), counts
        )
        / 6
    )
    density = 4 * total / np.sqrt(counts + 4)
    return np.column_stack([np.ones(len(counts)), np.log1p(total), np.log1p(density)])
