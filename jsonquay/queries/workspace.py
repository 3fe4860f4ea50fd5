"""Isolated folders and databases in which queries can run jobs end to end."""

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jsonquay.functions.sql import identifier, literal
from jsonquay.plans.configured import escape_catalog_name
from jsonquay.scratch import scratch_location
from jsonquay.sinks.table import Table, publish
from jsonquay.sources.replay import restore_documents, with_encoded_paths
from jsonquay.storage import escape_glob


class Workspace:
    """A fresh folder below ``spark.checkpoint.dir``, with catalog names that no one else uses."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._root = scratch_location(spark)
        self._prefix = f"jsonquay_{uuid.uuid4().hex[:12]}"

    @cached_property
    def database(self) -> str:
        """The workspace's main database."""
        return self.database_for("main")

    def database_for(self, name: str) -> str:
        """Return the workspace-scoped database for ``name``, creating it if missing."""
        database = f"{self._prefix}_{escape_catalog_name(name)}"
        location = literal(self.path(f"databases/{database}"))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(database)} LOCATION {location}"
        )
        return database

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the workspace."""
        return f"{self._root}/{name}"

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the Parquet folder at :meth:`path`."""
        return self.spark.read.schema(schema).parquet(escape_glob(self.path(name)))

    def table(self, name: str) -> Table:
        """Return a reference to a table in the main database without creating the table."""
        return Table(self.spark, self.database, name)

    def empty_table(
        self, name: str, schema_ddl: str = "id string, name string"
    ) -> Table:
        """Create an empty table."""
        return self.table(name).declare(self.path(name), schema_ddl)

    def table_of(self, name: str, df: DataFrame) -> Table:
        """Create a table from ``df``."""
        table = self.table(name)
        publish(df, table, self.path(name))
        return table

    def partitioned_table_of(self, name: str, df: DataFrame) -> Table:
        """Create a table from ``df``, partitioned by its last column."""
        partition_cols = df.columns[-1:]
        schema_ddl = df.schema.toNullable().toDDL()
        table = self.table(name).declare(
            self.path(name), schema_ddl, partition_by=partition_cols
        )
        table.append(df, partition_cols)
        return table

    def landing_folder(self, files_df: DataFrame) -> str:
        """Restore source files, including hidden ones, to a landing folder and return its path."""
        restore_documents(with_encoded_paths(files_df), self.path("landing"))
        return self.path("landing")
