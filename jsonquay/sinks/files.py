"""Append-only Parquet and JSON Lines file writers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from jsonquay.storage import Folder

CODECS = ("snappy", "gzip", "none")


def write_parquet(
    rows: DataFrame,
    location: str,
    codec: str = "snappy",
    partition_by: Sequence[str] = (),
) -> None:
    """Append the rows to ``location`` as new Parquet files, leaving existing files untouched."""
    check_codec(codec)
    if Folder(rows.sparkSession, location).exists("_spark_metadata"):
        raise ValueError(
            f"{location} belongs to a streaming file sink, which would hide new files"
        )
    writer = (
        cluster_by_partition(rows, partition_by)
        .write.mode("append")
        .partitionBy(*partition_by)
    )
    writer.parquet(location, compression=codec)


def write_json_lines(lines_df: DataFrame, location: str) -> None:
    """Append the ``line_text`` column to ``location`` as new text files, one line per row."""
    lines_df.select("line_text").write.mode("append").text(location)


def check_codec(codec: str) -> None:
    """Raise ``ValueError`` if the compression codec is not supported."""
    if codec not in CODECS:
        raise ValueError(f"codec must be one of {', '.join(CODECS)}, not {codec!r}")


def cluster_by_partition(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files. Spark splits skewed partitions."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows
