"""Spark session setup, configuration and execution helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def build_session(
    app_name: str = "jsonquay", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the Spark UI off by default. The jobs work with any session."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={"spark.ui.enabled": "false", **(settings or {})}
    ).getOrCreate()


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Make Spark keep the last value of a duplicate JSON key instead of rejecting the record.

    Spark exposes this only as a session setting and reads it at query execution time. It is the
    only setting that the library does not restore.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping any that the user has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count needed to use all cores, allowing for executors not yet started."""
    num_cores = spark.sparkContext.defaultParallelism
    if spark.sparkContext.master.startswith("local"):
        return num_cores
    return max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes Spark for reading small files from a landing folder.

    Spark's defaults would start a task and write an output file for every 32 tiny input files,
    and start one listing task per path.
    """
    listing_tasks = 2 * get_parallelism(spark)
    return default_settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "64k",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                listing_tasks
            ),
        },
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def repartition_across_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` across all cores. Use when row size does not reflect compute cost."""
    return df.repartition(get_parallelism(df.sparkSession), key)


def run_tasks(df: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], None]) -> None:
    """Call ``task`` on each partition's Arrow batches. The task must be idempotent."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        task(batches)
        return iter(())

    df.mapInArrow(process_partition, "unused int").write.format("noop").mode(
        "append"
    ).save()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, which needs no Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
