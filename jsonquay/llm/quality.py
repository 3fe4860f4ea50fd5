"""Score text quality using kernel ridge regression on text statistics.

Random Fourier features approximate a Gaussian kernel, so training needs only fixed-size normal
equations, summed across partitions. Isotonic regression on the leave-one-out scores then
calibrates ridge scores to probabilities. Both fits use every labelled row.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsonquay.functions.sql import aliased_columns
from jsonquay.llm import arrays
from jsonquay.llm.tasks import map_texts
from jsonquay.llm.words import byte_set, encode_utf8, split_words

STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "short_words",
    "repeated_words",
    "repeated_triples",
    "doubled_words",
    "commonest_word",
    "log_line_length",
    "repeated_lines",
    "finished_lines",
    "finished_words",
    "symbols",
    "digits",
    "capitals",
)

_CHARACTER_CLASSES = {
    "symbols": byte_set(set(punctuation.encode()) - set(b".,'\"")),
    "digits": byte_set(digits.encode()),
    "capitals": byte_set(ascii_uppercase.encode()),
}
_CALIBRATION_STEPS = 256


@dataclass(frozen=True)
class FourierFeatures:
    """Cosines of random projections, whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    def of(self, statistics: pa.Array) -> np.ndarray:
        """Return one feature row per list of statistics, with a leading intercept column."""
        inputs = statistics.flatten().to_numpy().reshape(-1, len(self.frequencies))
        features = np.cos(inputs @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([np.ones(len(inputs)), features])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and an isotonic calibration curve from ``knots`` to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Return the probability that a text is high quality, given its :func:`text_statistics`."""

        def predict_proba(batch: pa.Array) -> pa.Array:
            ridge_scores = self.features.of(batch) @ self.weights
            return pa.array(
                np.interp(ridge_scores, self.knots, self.probabilities).round(6)
            )

        return F.arrow_udf(predict_proba, "double")(statistics)


def text_statistics(text: Column | str = "text") -> Column:
    """Compute an array of statistics over each full text, in :data:`STATISTIC_NAMES` order.

    All values are 0 for NULL and empty texts.
    """
    return map_texts(_compute_statistics, "array<double>", text)


def train_quality(
    statistics_df: DataFrame,
    labels_df: DataFrame,
    n_features: int = 256,
    bandwidth: float = 4.0,
    penalty: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Train a quality model on the ``statistics`` of each ``doc_id`` with a ``label`` of 0 or 1.

    ``bandwidth`` is the kernel bandwidth, in standard deviations of each statistic. Rows with a
    NULL id or label are ignored, conflicting labels are averaged, and documents are not
    deduplicated. Identical texts get identical scores. With a single class, every score equals
    that label; with no training examples, every score is 0.5.
    """
    mean_labels_df = (
        labels_df.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(*aliased_columns(label="avg(label)"))
    )
    train_df = (
        statistics_df.select("doc_id", "statistics")
        .join(mean_labels_df, "doc_id")
        .drop("doc_id")
    )
    stddevs = train_df.agg(
        *(F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTIC_NAMES)))
    ).first()
    # Enforce a minimum scale so that a near-constant statistic cannot dominate the distances.
    scales = bandwidth * np.array([max(stddev or 0, 0.02) for stddev in stddevs])
    rng = np.random.default_rng(seed)
    feature_map = FourierFeatures(
        rng.normal(size=(len(scales), n_features)) / scales[:, None],
        rng.uniform(0, 2 * np.pi, n_features),
    )
    equations = _normal_equations(train_df, feature_map)
    inverse = np.linalg.inv(equations[:, :-1] + penalty * np.eye(n_features + 1))
    weights = inverse @ equations[:, -1]

    def predict_leave_one_out(statistics: pa.Array, label: pa.Array) -> pa.Array:
        features = feature_map.of(statistics)
        leverage = (features @ inverse * features).sum(axis=1)
        return pa.array(
            (features @ weights - leverage * label.to_numpy()) / (1 - leverage)
        )

    return QualityModel(
        feature_map, weights, *_fit_calibration(train_df, predict_leave_one_out)
    )


def fit_isotonic(totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to ``totals / counts`` by pooling adjacent violators (PAVA)."""
    pools: list[tuple[float, float, int]] = []
    for total, count in zip(totals, counts):
        width = 1
        while pools and pools[-1][0] * count >= total * pools[-1][1]:
            total, count, width = np.add(pools.pop(), (total, count, width))
        pools.append((total, count, int(width)))
    return np.array(
        [total / count for total, count, width in pools for _ in range(width)]
    )


def _normal_equations(train_df: DataFrame, feature_map: FourierFeatures) -> np.ndarray:
    """Compute ``[Z'Z | Z'y]`` from per-partition partial sums, aggregated by matrix row."""
    n_weights = len(feature_map.phases) + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_weights, n_weights + 1))
        for batch in batches:
            features = feature_map.of(batch["statistics"])
            total += features.T @ np.column_stack([features, batch["label"].to_numpy()])
        sums = pa.ListArray.from_arrays(
            (n_weights + 1) * np.arange(n_weights + 1), total.ravel()
        )
        yield pa.record_batch({"equation": np.arange(n_weights), "sums": sums})

    partial_sums_df = train_df.mapInArrow(
        compute_partial_sums, "equation bigint, sums array<double>"
    )
    totals_df = partial_sums_df.groupBy("equation").agg(
        Summarizer.sum(array_to_vector(F.col("sums")))
    )
    equations = np.zeros((n_weights, n_weights + 1))
    for row_idx, sums in totals_df.collect():
        equations[row_idx] = sums.toArray()
    return equations


def _fit_calibration(
    train_df: DataFrame, predict_leave_one_out: Callable[[pa.Array, pa.Array], pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration curve to a score histogram with a fixed number of bins."""
    scored_df = train_df.withColumn(
        "score", F.arrow_udf(predict_leave_one_out, "double")("statistics", "label")
    )
    bin_expr = f"round(greatest(least(score, 2), -1) * {_CALIBRATION_STEPS}) / {_CALIBRATION_STEPS}"
    bins = (
        scored_df.groupBy(F.expr(bin_expr))
        .agg(F.sum("label"), F.count("label"))
        .collect()
    )
    knots, totals, counts = np.array(sorted(bins) or [(0, 0.5, 1)]).T
    return knots, fit_isotonic(totals, counts)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = split_words(encode_utf8(texts))
    data = np.frombuffer(words.data, np.uint8)
    counts = words.counts
    hashes = words.hashes()
    word_lengths = words.ends - words.starts
    n_words = np.maximum(counts, 1)
    n_bytes = np.maximum(arrays.sum_lists(word_lengths, counts), 1)

    line_ends = np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
    line_offsets = arrays.distinct(np.r_[0, line_ends])
    line_counts = np.diff(np.searchsorted(line_offsets, arrays.offsets(counts)))
    n_lines = np.maximum(line_counts, 1)
    ends_sentence = np.frombuffer(byte_set(b".!?"), bool)[data[words.ends - 1]]
    prev_hashes = arrays.lag_lists(hashes, counts, 1)
    trigram_hashes = hashes + 3 * prev_hashes + 9 * arrays.lag_lists(hashes, counts, 2)
    line_hashes = arrays.sum_lists(hashes, np.diff(line_offsets))
    adjacent_repeats = arrays.sum_lists(hashes == prev_hashes, counts)

    is_first_occurrence = arrays.sort_lists(hashes, counts)
    distinct_counts = arrays.sum_lists(is_first_occurrence, counts)
    term_frequencies = np.diff(np.flatnonzero(is_first_occurrence), append=len(hashes))
    statistics = {
        "log_words": np.log1p(counts),
        "log_word_length": np.log(n_bytes / n_words),
        "short_words": arrays.sum_lists(word_lengths <= 3, counts) / n_words,
        "repeated_words": (counts - distinct_counts) / n_words,
        "repeated_triples": arrays.sum_lists(
            ~arrays.sort_lists(trigram_hashes, counts), counts
        )
        / n_words,
        "doubled_words": adjacent_repeats / n_words,
        "commonest_word": arrays.reduce_lists(
            np.maximum, term_frequencies, distinct_counts
        )
        / n_words,
        "log_line_length": np.log(n_words / n_lines),
        "repeated_lines": arrays.sum_lists(
            ~arrays.sort_lists(line_hashes, line_counts), line_counts
        )
        / n_lines,
        "finished_lines": arrays.sum_lists(
            ends_sentence[line_offsets[1:] - 1], line_counts
        )
        / n_lines,
        "finished_words": arrays.sum_lists(ends_sentence, counts) / n_words,
    }
    for name, lookup_table in _CHARACTER_CLASSES.items():
        match_positions = np.flatnonzero(
            np.frombuffer(words.data.translate(lookup_table), bool)
        )
        statistics[name] = (
            np.diff(np.searchsorted(match_positions, words.bounds)) / n_bytes
        )
    matrix = np.column_stack([statistics[name] for name in STATISTIC_NAMES])
    return pa.ListArray.from_arrays(
        len(STATISTIC_NAMES) * np.arange(len(matrix) + 1), matrix.ravel()
    )
