"""Vectorized tokenization and word hashing that avoids creating a Python object per word."""

from collections.abc import Iterable
from dataclasses import dataclass
from string import ascii_letters, digits, whitespace

import numpy as np
import pyarrow as pa

from jsonquay.llm.arrays import mix64, offsets, concat_ranges, sum_lists


def byte_set(members: Iterable[int]) -> bytes:
    """Build a ``bytes.translate`` table that maps the members to 1 and all other bytes to 0."""
    member_set = set(members)
    return bytes(byte in member_set for byte in range(256))


# Tokenizer alphabets: anything but ASCII whitespace, or letters, digits and all non-ASCII bytes.
NON_WHITESPACE = byte_set(set(range(256)) - set(whitespace.encode()))
ALPHANUMERIC = byte_set([*(ascii_letters + digits).encode(), *range(128, 256)])

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word spans in ``data``, a buffer of newline-terminated UTF-8 texts.

    ``bounds`` holds the start offset of each text, and ``counts`` the number of words per text.
    """

    data: bytes
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.starts, self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, ignoring ASCII case."""
        uint64_view = np.ndarray(
            len(self.data) - 7, "<u8", self.data.lower(), strides=1
        )
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        )
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, tail_counts)
        tail_offsets = 8 * concat_ranges(1, tail_counts)
        tails = uint64_view[self.starts[word_idx] + tail_offsets]
        tails &= _LOW_BYTE_MASKS.take(lengths[word_idx] - tail_offsets, mode="clip")
        hashes[long_words] += sum_lists(
            mix64(mix64(tails) + tail_offsets.view(np.uint64)), tail_counts
        )
        return mix64(hashes + lengths.view(np.uint64))

    def spelled(self, indices: np.ndarray | slice = slice(None)) -> pa.LargeBinaryArray:
        """Return the bytes of the words at ``indices``."""
        starts = self.starts[indices]
        lengths = self.ends[indices] - starts
        content = np.frombuffer(self.data, np.uint8)[concat_ranges(starts, lengths)]
        buffers = [None, pa.py_buffer(offsets(lengths)), pa.py_buffer(content)]
        return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode each text as UTF-8, treating NULL as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def concat_texts(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """Build ``data`` and ``bounds`` for :class:`Words`, padded to keep 8-byte reads in range."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return b"\n".join([*texts, b" " * 8]), offsets(lengths + 1)


def split_words(texts: list[bytes], alphabet: bytes = NON_WHITESPACE) -> Words:
    """Tokenize the texts into maximal runs of bytes from the alphabet."""
    data, bounds = concat_texts(texts)
    in_word = np.frombuffer(data.translate(alphabet), bool)
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    return Words(data, bounds, edges[::2].copy(), edges[1::2].copy())
