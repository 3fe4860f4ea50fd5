"""Read files from a distributed listing; Spark's built-in readers need all paths on the driver.

All batch loads use this module, regardless of file count or size. The Python tasks only fetch
bytes; decoding and parsing stay in the JVM.

A file is decompressed if its extension is ``.gz``, ``.bz2`` or ``.deflate`` and its magic bytes
match. A byte order mark (BOM) is stripped from the first line. In ``strict`` mode, the extension
alone determines the codec and the BOM is kept. An archive that cannot be fully decompressed yields
a single row with NULL text.
"""

import bz2
import posixpath
import zlib
from codecs import BOM_UTF8
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from jsonquay.functions.sql import utf8_text
from jsonquay.session import get_parallelism
from jsonquay.sources.listing import Listing, open_root

# The task count is based on total file size plus a fixed open cost per file.
_TASK_BYTES = 128 << 20
_OPEN_COST_BYTES = 64 << 10
_BATCH_BYTES = 4 << 20
_CHUNK_BYTES = 1 << 20

# File extension -> (magic bytes, factory for a single-stream decompressor).
_CODECS = {
    ".gz": (b"\x1f\x8b", partial(zlib.decompressobj, wbits=31)),
    ".bz2": (b"BZh", bz2.BZ2Decompressor),
    ".deflate": (b"x", zlib.decompressobj),
}

_CONTENT_SCHEMA = pa.schema({"file_path": pa.string(), "content": pa.binary()})

_Reader = Callable[[pa.NativeFile, dict[str, Any]], Iterable[bytes]]


class _CorruptArchiveError(Exception):
    """Raised when an archive is truncated, is corrupt, or does not match its codec."""


def fetch_documents(listing: Listing, strict: bool = False) -> DataFrame:
    """Return one row per listed file, with ``file_path`` and ``body``."""
    return _fetch(listing, listing.entries, partial(_read_document, strict), "body")


def fetch_lines(
    listing: Listing, strict: bool = False, split_bytes: int = 32 << 20
) -> DataFrame:
    """Return one row per line, with ``file_path`` and ``line_text``.

    Uncompressed files are split every ``split_bytes``. A line belongs to the split it starts in.
    """
    offsets_expr = f"sequence(0L, greatest(size_bytes - 1, 0), {split_bytes})"
    splits = listing.entries.selectExpr("*", f"explode({offsets_expr}) AS start")
    return _fetch(
        listing, splits, partial(_read_line_range, strict, split_bytes), "line_text"
    )


def _fetch(
    listing: Listing, parts: DataFrame, read: _Reader, output_column: str
) -> DataFrame:
    cost_bytes = listing.size_bytes + listing.files * _OPEN_COST_BYTES
    num_tasks = max(
        1,
        cost_bytes // _TASK_BYTES,
        min(get_parallelism(parts.sparkSession), cost_bytes // _CHUNK_BYTES),
    )
    return (
        parts.repartition(num_tasks, *parts.columns)
        .mapInArrow(partial(_read_in_batches, read), from_arrow_schema(_CONTENT_SCHEMA))
        .selectExpr("file_path", f"{utf8_text('content')} AS {output_column}")
    )


def _read_in_batches(
    read: _Reader, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    paths, contents, buffered_bytes = [], [], 0
    for path, content in _pieces(
        read, (part for batch in batches for part in batch.to_pylist())
    ):
        paths.append(path)
        contents.append(content)
        buffered_bytes += len(path) + len(content or b"")
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch([paths, contents], schema=_CONTENT_SCHEMA)
            paths, contents, buffered_bytes = [], [], 0
    yield pa.record_batch([paths, contents], schema=_CONTENT_SCHEMA)


def _pieces(
    read: _Reader, parts: Iterator[dict[str, Any]]
) -> Iterator[tuple[str, bytes | None]]:
    cached_open = cache(open_root)
    for part in parts:
        filesystem, folder, _ = cached_open(part["root"])
        path = part["file_path"]
        with filesystem.open_input_file(posixpath.join(folder, path)) as file:
            try:
                yield from ((path, content) for content in read(file, part))
            except _CorruptArchiveError:
                yield path, None


def _read_document(
    strict: bool, file: pa.NativeFile, part: dict[str, Any]
) -> list[bytes]:
    codec = _detect_codec(strict, file, part["file_path"])
    return [b"".join(_decompress(file, codec) if codec else _read_chunks(file))]


def _read_line_range(
    strict: bool, length: int, file: pa.NativeFile, part: dict[str, Any]
) -> Iterator[bytes]:
    start = part["start"]
    if not (codec := _detect_codec(strict, file, part["file_path"])):
        offset, end = max(start - 1, 0), start + length
        chunks = _read_chunks(file, offset)
    elif start == 0:
        # Decompress once up front to verify every checksum before emitting any lines.
        offset = 0
        end = sum(map(len, _decompress(file, codec)))
        chunks = _decompress(file, codec)
    else:
        return
    for line in _split_lines(chunks):
        if offset >= end:
            return
        if offset >= start:
            yield line if offset or strict else line.removeprefix(BOM_UTF8)
        offset += len(line) + 1


def _split_lines(chunks: Iterator[bytes]) -> Iterator[bytes]:
    line_buffer: list[bytes] = []
    for chunk in chunks:
        *lines, remainder = chunk.split(b"\n")
        if lines:
            yield from chain([b"".join([*line_buffer, lines[0]])], lines[1:])
            line_buffer = []
        line_buffer.append(remainder)
    if last_line := b"".join(line_buffer):
        yield last_line


def _detect_codec(
    strict: bool, file: pa.NativeFile, path: str
) -> Callable[[], Any] | None:
    magic, codec = _CODECS.get(posixpath.splitext(path)[1], (b"", None))
    return codec if codec and (strict or file.read_at(len(magic), 0) == magic) else None


def _read_chunks(
    file: pa.NativeFile, start: int = 0, length: int = _CHUNK_BYTES
) -> Iterator[bytes]:
    size = file.size()
    return (
        file.read_at(min(length, size - offset), offset)
        for offset in range(start, size, length)
    )


def _decompress(file: pa.NativeFile, codec: Callable[[], Any]) -> Iterator[bytes]:
    """Yield decompressed chunks from all concatenated streams in an archive."""
    decompressor = codec()
    for chunk in _read_chunks(file, length=_CHUNK_BYTES // 4):
        while chunk:
            decompressor = codec() if decompressor.eof else decompressor
            try:
                content = decompressor.decompress(chunk)
            except (zlib.error, OSError) as error:
                raise _CorruptArchiveError from error
            yield content
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise _CorruptArchiveError
