"""Detect and mask credentials in text using regexes and a conditional random field (CRF).

The CRF tags tokens, which are alphanumeric runs or single punctuation characters. Its features are
token shape, neighbouring words and how code-like the whole file is. It catches secrets that the
regexes miss, such as bearer tokens, passwords in URLs and random keys with no identifying context.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsonquay.llm import arrays
from jsonquay.llm.crf import BEGIN, INSIDE, OUTSIDE, Tagger, fit_tagger
from jsonquay.llm.secret_examples import generate_synthetic_examples
from jsonquay.llm.tasks import as_text, document_key, map_texts
from jsonquay.llm.words import Words, encode_utf8, concat_texts

# Secret kind -> (regex whose last group captures the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
KINDS = (*PATTERNS, "tagged")

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_FOREIGN = 8
_MARK = 16
_ASCII_CLASSES = {
    ascii_lowercase: _LOWER,
    ascii_uppercase: _UPPER,
    digits: _DIGIT,
    whitespace: 0,
}
_BYTE_CLASSES = bytes(
    next((bit for chars, bit in _ASCII_CLASSES.items() if chr(byte) in chars), _MARK)
    for byte in range(128)
).ljust(256, bytes([_FOREIGN]))
_LENGTH_BINS = np.digitize(np.arange(33), [2, 4, 8, 12, 16, 20, 32])
_CLASS_SWITCH_BINS = np.digitize(np.arange(13), [1, 2, 3, 4, 6, 8, 12])

_SHAPES, _WORD_BITS = 32 * 8 * 8, 14
_TEMPLATE_SIZES = (4 * _SHAPES,) * 4 + (32 * 16,) + (1 << _WORD_BITS,) * 5
_PASSAGE_CHARS = 160


@dataclass(frozen=True)
class SecretScanner:
    """Scans whole texts of any length for secrets. NULL and empty texts yield no matches."""

    tagger: Tagger

    def spans(self, text: Column | str = "text") -> Column:
        """Return each secret's ``kind``, ``start`` and ``end``, sorted by start and kind.

        Offsets are in code points. Regex matches are reported in full, so an assignment starts at
        its key name. ``tagged`` spans are reported unless contained in a regex match.
        """
        return_type = "array<struct<kind string, start bigint, end bigint>>"
        return map_texts(
            lambda texts: pa.array(self.find(texts), _SPANS_TYPE), return_type, text
        )

    def masked(self, text: Column | str = "text", mask: str = "<SECRET>") -> Column:
        """Replace each contiguous run of secrets with ``mask``, preserving key names and NULLs."""

        def mask_batch(texts: pa.Array) -> pa.Array:
            spans_by_row = self.find(texts, with_names=False)
            masked_texts = [
                _mask_spans(texts[row].as_py(), spans, mask)
                for row, spans in enumerate(spans_by_row)
                if spans
            ]
            has_secret = pa.array(map(bool, spans_by_row), pa.bool_())
            return pc.replace_with_mask(
                texts, has_secret, pa.array(masked_texts, texts.type)
            )

        return F.when(F.isnotnull(text), map_texts(mask_batch, "string", text))

    def find(
        self, texts: pa.Array, with_names: bool = True
    ) -> list[list[tuple[str, int, int]]]:
        """Compute :meth:`spans` for in-memory texts.

        If ``with_names`` is false, an assignment's span covers only its value.
        """
        spans_by_row = _find_pattern_matches(texts, with_names)
        tokens, features = _extract_features(encode_utf8(texts))
        counts = tokens.counts
        tags = self.tagger.tag(features, counts)
        continues_span = (tags == INSIDE) & (
            arrays.lag_lists(tags, counts, 1) != OUTSIDE
        )
        starts = tokens.starts[(tags != OUTSIDE) & ~continues_span]
        ends = tokens.ends[(tags != OUTSIDE) & ~np.roll(continues_span, -1)]
        rows = np.searchsorted(tokens.bounds, starts, "right") - 1
        text_starts, starts, ends = _to_code_point_offsets(
            tokens, np.array([tokens.bounds[rows], starts, ends])
        )
        for row, start, end in zip(
            rows, (starts - text_starts).tolist(), (ends - text_starts).tolist()
        ):
            spans_by_row[row].append((start, len(PATTERNS), end))
        return [list(_resolve_spans(spans)) for spans in spans_by_row]


def train_scanner(
    docs: DataFrame, num_examples: int = 2500, seed: int = 0
) -> SecretScanner:
    """Train a scanner on synthetic secrets inserted into corpus passages.

    One short passage is sampled from each of at most ``num_examples`` documents.
    """
    sample_hash = F.xxhash64(F.lit(seed), document_key()).alias("chance")
    passage_start = (
        f"1 + int(pmod(chance, greatest(length(text) - {_PASSAGE_CHARS}, 1)))"
    )
    sample_df = (
        docs.select(sample_hash, as_text("text").alias("text"))
        .filter(f"pmod(xxhash64(chance), {docs.count() + 1}) < {2 * num_examples}")
        .selectExpr(
            "chance", f"substr(text, {passage_start}, {_PASSAGE_CHARS}) AS passage"
        )
        .orderBy("chance")
        .limit(num_examples)
    )
    return fit_scanner(
        generate_synthetic_examples(
            [row.passage for row in sample_df.collect()], num_examples, seed
        )
    )


def fit_scanner(examples: Iterable[tuple[str, list[tuple[int, int]]]]) -> SecretScanner:
    """Fit a scanner on texts with labelled secret spans. Regex matches also count as secrets."""
    texts, labelled_spans = zip(*examples)
    tokens, features = _extract_features([text.encode() for text in texts])
    text_starts, starts, ends = (
        _to_code_point_offsets(tokens, byte_offsets)
        for byte_offsets in (tokens.bounds, tokens.starts, tokens.ends)
    )
    tags = np.full(len(starts), OUTSIDE)
    matches_by_row = _find_pattern_matches(pa.array(texts), with_names=False)
    for text_start, spans, matches in zip(text_starts, labelled_spans, matches_by_row):
        for start, *_, end in [*matches, *spans]:
            first_token = np.searchsorted(ends, text_start + start, "right")
            tags[first_token : np.searchsorted(starts, text_start + end)] = INSIDE
            tags[first_token] = BEGIN
    return SecretScanner(fit_tagger(features, _TEMPLATE_SIZES, tags, tokens.counts))


def _find_pattern_matches(
    texts: pa.Array, with_names: bool
) -> list[list[tuple[int, int, int]]]:
    """Return each text's regex matches as (start, kind index, end) tuples."""
    matches_by_row: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    combined_pattern = "|".join(f"(?:{pattern})" for pattern, _ in PATTERNS.values())
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, combined_pattern)
    ).to_pylist():
        text = texts[row].as_py()
        for kind, (pattern, min_length) in enumerate(PATTERNS.values()):
            for match in re.finditer(pattern, text, re.ASCII):
                start, end = match.span(match.lastindex)
                if end - start >= min_length:
                    matches_by_row[row].append(
                        (match.start() if with_names else start, kind, end)
                    )
    return matches_by_row


def _resolve_spans(spans: list[tuple[int, int, int]]) -> Iterable[tuple[str, int, int]]:
    matched_until = 0
    for start, kind, end in sorted(spans):
        if kind < len(PATTERNS):
            matched_until = max(matched_until, end)
        if kind < len(PATTERNS) or end > matched_until:
            yield KINDS[kind], start, end


def _mask_spans(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    unmasked_parts, masked_until = [], 0
    for _, start, end in spans:
        if start > masked_until or not unmasked_parts:
            unmasked_parts.append(text[masked_until:start])
        masked_until = max(masked_until, end)
    return mask.join([*unmasked_parts, text[masked_until:]])


def _to_code_point_offsets(tokens: Words, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    continuations = np.flatnonzero(np.frombuffer(tokens.data, np.int8) < -64)
    return byte_offsets - np.searchsorted(continuations, byte_offsets)


def _extract_features(texts: list[bytes]) -> tuple[Words, list[np.ndarray]]:
    """Return the tokens and one feature array per template in :data:`_TEMPLATE_SIZES`."""
    data, bounds = concat_texts(texts)
    classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    prev_classes = np.roll(classes, 1)
    continues_token = (classes & 15 > 0) & (prev_classes & 15 > 0)
    starts = np.flatnonzero((classes > 0) & ~continues_token)
    ends = np.flatnonzero((classes > 0) & ~np.roll(continues_token, -1)) + 1
    tokens = Words(data, bounds, starts, ends)
    counts = tokens.counts

    # Random strings switch frequently between lowercase, uppercase and digits.
    switch_offsets = np.flatnonzero(continues_token & (classes != prev_classes))
    switch_tokens = np.searchsorted(starts, switch_offsets) - 1
    class_mask = classes[starts].astype(np.int64)
    np.bitwise_or.at(
        class_mask, switch_tokens, classes[switch_offsets].astype(np.int64)
    )
    switch_counts = np.bincount(
        switch_tokens[classes[switch_offsets] & (_UPPER | _DIGIT) > 0],
        None,
        len(starts),
    )
    punct_tokens = np.flatnonzero(class_mask == _MARK)
    shape = _encode_token_shape(class_mask, ends - starts, switch_counts)
    shape[punct_tokens] = _SHAPES // 2 + np.frombuffer(data, np.uint8)[
        starts[punct_tokens]
    ].astype(np.int64)

    adjoins_prev = prev_classes[starts] > 0
    adjoins_next = np.roll(adjoins_prev, -1)
    run_starts = np.flatnonzero(~adjoins_prev)
    attached_tokens = np.flatnonzero(adjoins_prev)
    run_ids = np.cumsum(~adjoins_prev) - 1
    run_class_mask = class_mask[run_starts]
    run_switch_counts = switch_counts[run_starts]
    np.bitwise_or.at(
        run_class_mask, run_ids[attached_tokens], class_mask[attached_tokens]
    )
    np.add.at(
        run_switch_counts, run_ids[attached_tokens], switch_counts[attached_tokens]
    )
    run_shape = _encode_token_shape(
        run_class_mask, ends[~adjoins_next] - starts[run_starts], run_switch_counts
    )[run_ids]

    denominators = np.maximum(counts, 1)
    punct_ratio_bin = np.digitize(
        arrays.sum_lists(class_mask == _MARK, counts) / denominators, [0.15, 0.3, 0.5]
    )
    digit_ratio_bin = np.digitize(
        arrays.sum_lists(class_mask & _DIGIT > 0, counts) / denominators,
        [0.1, 0.2, 0.4],
    )
    word_hash = (tokens.hashes() >> 64 - _WORD_BITS).view(np.int64)
    adjacency = 2 * adjoins_prev + adjoins_next
    return tokens, [
        4 * shape + adjacency,
        4 * run_shape + adjacency,
        4 * arrays.lag_lists(shape, counts, 1) + adjacency,
        4 * arrays.lag_lists(shape, counts, -1) + adjacency,
        32 * np.repeat(4 * punct_ratio_bin + digit_ratio_bin, counts) + class_mask,
        word_hash,
        *(arrays.lag_lists(word_hash, counts, lag) for lag in (1, 2, 3, -1)),
    ]


def _encode_token_shape(
    class_mask: np.ndarray, lengths: np.ndarray, switch_counts: np.ndarray
) -> np.ndarray:
    length_bin = _LENGTH_BINS.take(lengths, mode="clip")
    return (
        class_mask << 6
        | length_bin << 3
        | _CLASS_SWITCH_BINS.take(switch_counts, mode="clip")
    )
