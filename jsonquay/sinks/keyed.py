"""A merge-on-read table with one current row per key, optimized for frequent small upserts."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from jsonquay.operators.latest import latest_per_key, latest_per_key_sql
from jsonquay.sinks.files import write_parquet
from jsonquay.sinks.table import Table
from jsonquay.storage import Folder

_MERGED_SIZE_FILE = "_merged_bytes"


@dataclass(frozen=True)
class KeyedTable:
    """A table that exposes the row with the highest ``rank`` for each key.

    Updates are appended to the table ``<name>_rows`` and deduplicated by the view ``<name>``.
    Compaction removes superseded rows only when the stored data has doubled in size, so total
    work scales with the update volume rather than the number of updates times the table size.
    Merges are idempotent, so replaying a micro-batch is safe.
    """

    view: Table
    keys: Sequence[str]
    rank: Sequence[str]

    @property
    def stored(self) -> Table:
        """The view's backing table."""
        return Table(self.view.spark, self.view.database, f"{self.view.name}_rows")

    def declare(self, location: str, schema_ddl: str) -> Self:
        """Create the backing table and its view if missing."""
        table = self.stored.declare(location, schema_ddl)
        latest_sql = latest_per_key_sql(
            table.sql_name, table.read().columns, self.keys, self.rank
        )
        self.view.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.view.sql_name} AS {latest_sql}"
        )
        return self

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert the given rows, which may be older than those already stored."""
        spark, table = self.view.spark, self.stored
        storage = table.storage()
        folder = Folder(spark, storage.location)
        write_parquet(storage.fitted(updates_df), folder.location, storage.codec)
        table.refresh()
        if not folder.exists(_MERGED_SIZE_FILE):
            _save_merged_size(folder)
        elif folder.size_bytes() >= 2 * int(folder.read_text(_MERGED_SIZE_FILE)):
            table.replace(latest_per_key(table.read(), self.keys, self.rank))
            _save_merged_size(Folder(spark, table.storage().location))


def _save_merged_size(folder: Folder) -> None:
    folder.write_text(_MERGED_SIZE_FILE, str(folder.size_bytes()))
