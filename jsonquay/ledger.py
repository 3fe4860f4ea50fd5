"""Persist state across runs as small JSON entries in a folder."""

import json
from bisect import bisect_left
from collections.abc import Iterator
from itertools import count
from typing import Any

from pyspark.sql import SparkSession

from jsonquay.storage import Folder


class BaseLedger:
    """An append-only store of named entries. A *series* numbers a name pattern with 1, 2, 3, ..."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)

    def read(self, name: str) -> dict[str, Any] | None:
        """Return an entry's fields, or None if the entry does not exist."""
        if not self._has(name):
            return None
        return json.loads(self._folder.read_text(f"{name}.json"))

    def write(self, name: str, **fields: Any) -> None:
        """Write an entry unless it already exists."""
        if not self._has(name):
            self._folder.write_text(f"{name}.json", json.dumps(fields))

    def series(self, pattern: str) -> Iterator[dict[str, Any]]:
        """Yield all entries of a series in order."""
        for sequence_no in count(1):
            if (entry := self.read(pattern.format(sequence_no))) is None:
                return
            yield entry

    def length(self, pattern: str) -> int:
        """Count the entries in a series by binary search, without reading them."""
        upper = 1
        while self._has(pattern.format(upper)):
            upper *= 2
        return bisect_left(
            range(1, upper), True, key=lambda n: not self._has(pattern.format(n))
        )

    def latest(self, pattern: str) -> dict[str, Any] | None:
        """Return the latest entry in a series, or None if the series is empty."""
        return self.read(pattern.format(self.length(pattern)))

    def extend(self, pattern: str, **fields: Any) -> None:
        """Append an entry to a series."""
        self.write(pattern.format(self.length(pattern) + 1), **fields)

    def _has(self, name: str) -> bool:
        return self._folder.exists(f"{name}.json")
