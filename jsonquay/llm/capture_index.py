"""Look up the captures of a URL in web archives using a two-level index.

Captures are sorted by reversed-host key and range-partitioned into shards. Each shard is a CDXJ
file of independently compressed blocks, plus a sparse index of each block's first key. A lookup
binary-searches the sparse index and reads only the blocks that may contain its key. Shards are
evenly sized, so a heavily captured host or URL spans many shards and is read in parallel.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import chain, groupby, islice
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from jsonquay.llm.tasks import map_partitions
from jsonquay.llm.warc import (
    CAPTURE_SCHEMA,
    gunzip,
    gzip_member,
    read_records,
    url_key,
    write_archives,
)
from jsonquay.session import get_parallelism
from jsonquay.storage import Folder, open_task_filesystem, escape_glob

# The shard count is capped because lookups send every shard's key range to their tasks.
MAX_SHARDS = 16_384

_SHARD_SCHEMA = pa.schema(
    {"first_key": pa.string(), "last_key": pa.string(), "name": pa.string()}
)
_REQUEST_SCHEMA = pa.schema(
    {"name": pa.string(), "low": pa.string(), "high": pa.string()}
)
# Keys are printable ASCII, so this sorts after all of them.
_UPPER_BOUND_CHAR = "\x7f"


@dataclass(frozen=True)
class Archive:
    """A web archive at ``location``, with ``records``, an ``index`` and a ``shards`` manifest."""

    spark: SparkSession
    location: str

    def captures(self, urls_df: DataFrame, prefix: bool = False) -> DataFrame:
        """Return the index entries matching each ``url``'s key, or starting with it if ``prefix``.

        URLs are deduplicated by key. URLs that were never captured produce no rows.
        """
        reader = self.spark.read.schema(from_arrow_schema(_SHARD_SCHEMA))
        shards = sorted(
            reader.parquet(escape_glob(f"{self.location}/shards")).collect()
        )
        first_keys, last_keys, names = (
            [shard[column] for shard in shards] for column in _SHARD_SCHEMA.names
        )
        index_dir = Folder(self.spark, self.location).child("index")

        def route_to_shards(rows: Iterator[dict]) -> Iterator[dict]:
            for row in rows:
                low = url_key(row["url"])
                high = low + _UPPER_BOUND_CHAR if prefix else low
                for name in names[
                    bisect_left(last_keys, low) : bisect_right(first_keys, high)
                ]:
                    yield {"name": name, "low": low, "high": high}

        def search_partition(rows: Iterator[dict]) -> Iterator[dict]:
            for name, requests in groupby(rows, itemgetter("name")):
                key_ranges = (
                    bounds for bounds, _ in groupby(requests, itemgetter("low", "high"))
                )
                yield from _search_shard(f"{index_dir}/{name}", key_ranges)

        return (
            urls_df.select(F.col("url").cast("string"))
            .distinct()
            .transform(map_partitions, route_to_shards, _REQUEST_SCHEMA)
            .repartition(get_parallelism(self.spark), "name")
            .sortWithinPartitions("name", "low")
            .transform(map_partitions, search_partition, CAPTURE_SCHEMA)
        )

    def records(self, urls_df: DataFrame, prefix: bool = False) -> DataFrame:
        """Read the archived record for each entry returned by :meth:`captures`."""
        return read_records(self.captures(urls_df, prefix), f"{self.location}/records")


def build_archive(
    pages_df: DataFrame,
    location: str,
    captured_at: datetime,
    block_lines: int = 1000,
    shard_lines: int = 1_000_000,
) -> Archive:
    """Write the pages to a new folder with :func:`write_archives` and build their index.

    The shard manifest is written last, so a partially written archive cannot be opened.
    """
    spark = pages_df.sparkSession
    folder = Folder(spark, location)
    folder.create("index")
    index_dir = folder.child("index")
    captures_df = write_archives(pages_df, folder.child("records"), captured_at)
    num_shards = min(
        max(captures_df.count() // shard_lines + 1, get_parallelism(spark)), MAX_SHARDS
    )
    sort_cols = ("key", "timestamp", "filename", "offset")
    sorted_df = captures_df.repartitionByRange(
        num_shards, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    manifest_df = map_partitions(
        sorted_df,
        lambda rows: _write_shard(rows, index_dir, block_lines),
        _SHARD_SCHEMA,
    )
    manifest_df.write.parquet(folder.child("shards"))
    return Archive(spark, folder.location)


def _write_shard(
    captures: Iterator[dict], index_dir: str, block_lines: int
) -> Iterator[dict]:
    if not (first := next(captures, None)):
        return
    name, sparse_index, offset = uuid4().hex, [], 0
    filesystem, path = open_task_filesystem(f"{index_dir}/{name}")
    captures = chain([first], captures)
    with filesystem.open_output_stream(f"{path}.cdxj.gz", compression=None) as file:
        while block := list(islice(captures, block_lines)):
            length = file.write(
                gzip_member("".join(map(_format_index_line, block)).encode())
            )
            sparse_index.append(f"{block[0]['key']} {offset} {length}\n")
            offset, last = offset + length, block[-1]
    with filesystem.open_output_stream(f"{path}.idx") as file:
        file.write("".join(sparse_index).encode())
    yield {"first_key": first["key"], "last_key": last["key"], "name": name}


def _format_index_line(capture: dict) -> str:
    metadata = {
        name: capture[name] for name in ("digest", "filename", "offset", "length")
    }
    return f"{capture['key']} {capture['timestamp']} {json.dumps(metadata)}\n"


def _search_shard(
    location: str, key_ranges: Iterator[tuple[str, str]]
) -> Iterator[dict]:
    """Yield the captures in each key range. Sorted ranges usually reuse the cached block."""
    filesystem, path = open_task_filesystem(location)
    with filesystem.open_input_file(f"{path}.idx") as file:
        sparse_index = [line.split(" ") for line in file.read().decode().splitlines()]
    get_key = itemgetter(0)
    cached_offset = None
    lines = []
    with filesystem.open_input_file(f"{path}.cdxj.gz") as file:
        for low, high in key_ranges:
            start = max(bisect_left(sparse_index, low, key=get_key) - 1, 0)
            for _, offset, length in sparse_index[
                start : bisect_right(sparse_index, high, key=get_key)
            ]:
                if offset != cached_offset:
                    block = gunzip(file.read_at(int(length), int(offset))).decode()
                    cached_offset, lines = offset, [
                        line.split(" ", 2) for line in block.splitlines()
                    ]
                first = bisect_left(lines, low, key=get_key)
                for key, timestamp, metadata in lines[
                    first : bisect_right(lines, high, key=get_key)
                ]:
                    yield {"key": key, "timestamp": timestamp, **json.loads(metadata)}
