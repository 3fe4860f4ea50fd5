"""External catalog tables.

Data is never modified in place. Each rewrite goes to a new *generation*, a sibling of the table's
base folder. The rewrite is committed by a ledger entry in the base folder, and the catalog is then
updated to match, so a redeclared table has the same rows. A job that fails before the commit leaves
the table unchanged. Old generations are never deleted; ``partitions.find_unused_folders`` lists
them.
"""

import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonquay.functions.sql import identifier, literal
from jsonquay.ledger import BaseLedger
from jsonquay.sinks.files import check_codec, cluster_by_partition
from jsonquay.storage import Folder

_GENERATION_SUFFIX = re.compile(r"\.gen-[0-9a-f]{12}\Z")
_REWRITE_NAME_TEMPLATE = "rewrite-{}"


class RefreshError(RuntimeError):
    """Raised when a catalog refresh fails. The message includes the cause."""


@dataclass(frozen=True)
class Storage:
    """A table's location, format and schema, as recorded in the catalog."""

    location: str
    provider: str
    codec: str
    column_types: Mapping[str, str]
    partition_types: Mapping[str, str]

    def fitted(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns, using NULL for missing ones. Raise on a type mismatch."""
        input_columns = {name.lower() for name in rows.columns}
        for name, declared_type in self.column_types.items():
            if name.lower() not in input_columns:
                rows = rows.withColumn(name, F.lit(None).cast(declared_type))
        rows = rows.selectExpr(*map(identifier, self.column_types))
        for (name, actual_type), declared_type in zip(
            rows.dtypes, self.column_types.values()
        ):
            if actual_type != declared_type:
                raise TypeError(
                    f"column {name} is {actual_type}, but the table declares {declared_type}"
                )
        return rows

    @property
    def home(self) -> str:
        """The base location at which the table was declared, before any rewrite."""
        return get_base_location(self.location)

    @property
    def is_plain(self) -> bool:
        """Whether the table is plain Parquet or ORC rather than a snapshot-based table format."""
        return self.provider in ("parquet", "orc")

    def write(self, rows: DataFrame, location: str) -> None:
        """Write rows to a new folder with the table's schema, partitioning, format and codec."""
        writer = self.fitted(rows).write.partitionBy(*self.partition_types)
        writer.save(location, format=self.provider, compression=self.codec)

    def new_generation(self) -> str:
        """Return a unique sibling location for a new generation."""
        return f"{self.home}.gen-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Table:
    """A table in the session catalog. The database and table names are quoted as identifiers."""

    spark: SparkSession
    database: str
    name: str

    @property
    def sql_name(self) -> str:
        """The quoted, qualified table name."""
        return f"{identifier(self.database)}.{identifier(self.name)}"

    def declare(
        self,
        location: str,
        columns: str,
        *,
        partition_by: Sequence[str] = (),
        provider: str = "parquet",
        codec: str = "snappy",
        options: Mapping[str, str] | None = None,
    ) -> Self:
        """Create the database and external table at ``location`` if missing. No data is copied.

        If the table at that location has been rewritten, point the catalog at the latest data.
        """
        check_codec(codec)
        settings = {"compression": codec, **(options or {})}
        options_sql = ", ".join(
            f"{literal(key)} = {literal(value)}" for key, value in settings.items()
        )
        partition_keys = ", ".join(map(identifier, partition_by))
        folder = Folder(self.spark, location)
        folder.create()
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {identifier(self.database)}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name} ({columns})"
            f" USING {identifier(provider)} OPTIONS ({options_sql})"
            + (f" PARTITIONED BY ({partition_keys})" if partition_keys else "")
            + f" LOCATION {literal(folder.location)}"
        )
        rewrite = self._rewrites(folder.location).latest(_REWRITE_NAME_TEMPLATE)
        if rewrite and self.storage().home == folder.location:
            self._follow(folder.location, rewrite["column"], rewrite["folders"])
        return self

    def drop(self) -> None:
        """Drop the table from the catalog. An external table's files are not deleted."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name}")

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self.spark.table(self.sql_name)

    def storage(self) -> Storage:
        """Return the table's current storage metadata from the catalog."""
        sections = self._describe()
        details = sections["# Detailed Table Information"]
        codec_match = re.search(
            r"\bcompression=(\w+)", details.get("Storage Properties", "")
        )
        return Storage(
            location=details["Location"].removesuffix("/"),
            provider=details["Provider"].lower(),
            codec=codec_match[1].lower() if codec_match else "snappy",
            column_types=dict(self.read().dtypes),
            partition_types=sections.get("# Partition Information", {}),
        )

    def partition_location(self, partition: Mapping[str, object]) -> str:
        """Return the current catalog location for a partition spec (column name to value)."""
        details = self._describe(_partition_clause(partition))[
            "# Detailed Partition Information"
        ]
        return details["Location"].removesuffix("/")

    def append(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Append rows by column name, clustering on ``partition_by`` to limit the file count.

        Missing columns are filled with NULL, so older jobs keep working after columns are added.
        """
        table_columns = [name.lower() for name in self.read().columns]
        input_columns = {name.lower() for name in rows.columns}
        if unknown_columns := sorted(input_columns.difference(table_columns)):
            raise ValueError(
                f"{self.sql_name} has no column {', '.join(unknown_columns)}"
            )
        exprs = [
            identifier(name) if name in input_columns else "NULL"
            for name in table_columns
        ]
        cluster_by_partition(rows.selectExpr(*exprs), partition_by).write.insertInto(
            self.sql_name
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        storage = self.storage()
        rows = storage.fitted(rows)
        if not storage.is_plain:
            # Snapshot-based table formats overwrite atomically.
            rows.writeTo(self.sql_name).overwrite(F.lit(True))
        elif storage.partition_types:
            raise ValueError(
                f"{self.sql_name} is partitioned; replace its partitions instead"
            )
        else:
            generation = storage.new_generation()
            storage.write(rows, generation)
            self.switch({"": generation})
        self.refresh()

    def switch(self, locations: Mapping[str, str]) -> None:
        """Commit new locations, keyed by partition value, and update the catalog to match.

        The table must have at most one partition column; for an unpartitioned table, the only key
        is the empty string. Each location must be within the base location or a generation.
        """
        storage = self.storage()
        (column,) = storage.partition_types or [None]
        updates = {
            value: path.removeprefix(storage.home) for value, path in locations.items()
        }
        ledger = self._rewrites(storage.home)
        previous = (ledger.latest(_REWRITE_NAME_TEMPLATE) or {}).get("folders", {})
        defaults = dict.fromkeys(self.partition_values() if column else ())
        ledger.extend(
            _REWRITE_NAME_TEMPLATE, column=column, folders=defaults | previous | updates
        )
        self._follow(storage.home, column, updates)

    def add_columns(self, columns: Mapping[str, str]) -> None:
        """Add any missing ``columns`` (name to type) to the schema without changing data files."""
        existing_columns = {name.lower() for name in self.read().columns}
        missing = [
            f"{identifier(name)} {data_type}"
            for name, data_type in columns.items()
            if name.lower() not in existing_columns
        ]
        if missing:
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} ADD COLUMNS ({', '.join(missing)})"
            )

    def add_partitions(self, partitions: Iterable[Mapping[str, object]]) -> None:
        """Register the given partition specs at their default locations."""
        if clauses := " ".join(map(_partition_clause, partitions)):
            self.spark.sql(f"ALTER TABLE {self.sql_name} ADD IF NOT EXISTS {clauses}")

    def partitions(self) -> DataFrame:
        """The registered partitions, as one column ``partition`` like ``dt=2025-01-05``."""
        return self.spark.sql(f"SHOW PARTITIONS {self.sql_name}")

    def partition_values(self) -> list[str]:
        """Return the registered values of the table's single partition column as strings."""
        return [
            unquote(row.partition.partition("=")[2])
            for row in self.partitions().collect()
        ]

    def refresh(self) -> None:
        """Invalidate Spark's cache for the table so that new files become visible."""
        try:
            self.spark.catalog.refreshTable(self.sql_name)
        except (PySparkException, Py4JJavaError) as error:
            raise RefreshError(f"could not refresh {self.sql_name}: {error}") from error

    def _rewrites(self, base_location: str) -> BaseLedger:
        return BaseLedger(self.spark, f"{base_location}/_rewrites")

    def _follow(
        self, base_location: str, column: str | None, suffixes: Mapping[str, str | None]
    ) -> None:
        """Set the table's or each partition's location to ``base_location`` plus its suffix."""
        self.add_partitions({column: value} for value in suffixes if column)
        for value, suffix in suffixes.items():
            if suffix is not None:
                clause = _partition_clause({column: value}) if column else ""
                location = literal(base_location + suffix)
                self.spark.sql(
                    f"ALTER TABLE {self.sql_name} {clause} SET LOCATION {location}"
                )

    def _describe(self, partition_clause: str = "") -> dict[str, dict[str, str]]:
        description = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.sql_name} {partition_clause}"
        )
        sections, section = {}, {}
        for name, value, _ in description.collect():
            if name.startswith("# ") and not value:
                section = sections.setdefault(name, {})
            elif name and name != "# col_name":
                section[name] = value
        return sections


def publish(
    rows: DataFrame, table: Table, location: str, provider: str = "parquet"
) -> None:
    """Append rows by column name, first creating the table at ``location`` if it is missing."""
    table.declare(location, rows.schema.toNullable().toDDL(), provider=provider).append(
        rows
    )
    table.refresh()


def get_base_location(location: str) -> str:
    """Return the location without its generation suffix, if it has one."""
    return _GENERATION_SUFFIX.sub("", location)


def _partition_clause(partition: Mapping[str, object]) -> str:
    values = (
        f"{identifier(name)} = {literal(str(value))}"
        for name, value in partition.items()
    )
    return f"PARTITION ({', '.join(values)})"
