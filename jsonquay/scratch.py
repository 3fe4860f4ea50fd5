"""Scratch storage for intermediate results that must survive executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from jsonquay.functions.sql import aliased_columns
from jsonquay.storage import escape_glob


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing that lets scratch tables be grouped and joined by ``key`` without a shuffle."""

    number: int
    key: str


def scratch_location(spark: SparkSession) -> str:
    """An unused location in the shared folder that ``spark.checkpoint.dir`` names."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = _get_local_scratch_dir()
    return f"{base_dir.removesuffix('/')}/jsonquay-{uuid.uuid4().hex}"


def with_observation(
    frame: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Attach SQL aggregates as observed metrics, computed during the DataFrame's next action."""
    observation = Observation()
    return frame.observe(observation, *aliased_columns(**aggregates)), observation


def materialize(
    frame: DataFrame, rows_per_file: int = 0, buckets: BucketSpec | None = None
) -> DataFrame:
    """Write the DataFrame to a scratch table and return a scan of it.

    This truncates the lineage and gives Spark accurate size statistics, so it broadcasts the
    result only when safe and otherwise uses a plain shuffle whose skewed partitions it can split.
    ``rows_per_file`` prevents very large rows from being read thousands at a time.
    """
    spark = frame.sparkSession
    location = scratch_location(spark)
    writer = frame.write.option("maxRecordsPerFile", rows_per_file)
    if not buckets:
        writer.parquet(location)
        return spark.read.schema(frame.schema).parquet(escape_glob(location))
    # Bucketing requires a catalog table. The scan and its files remain valid after it is dropped.
    table_name = f"jsonquay_{uuid.uuid4().hex}"
    writer = writer.bucketBy(buckets.number, buckets.key).option("__globPaths__", False)
    writer.saveAsTable(table_name, "parquet", path=location)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_and_measure(
    frame: DataFrame, buckets: BucketSpec | None = None, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and also return SQL aggregates computed in the same pass."""
    frame, observation = with_observation(frame, **aggregates)
    return materialize(frame, buckets=buckets), observation.get


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Spark recomputes lost partitions."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@cache
def _get_local_scratch_dir() -> str:
    """Return a per-process temporary directory for local sessions with no checkpoint directory."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="jsonquay-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return f"file:{temp_dir.name}"
