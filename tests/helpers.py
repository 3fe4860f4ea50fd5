"""Helpers for building small test inputs and comparing results regardless of row order."""

import inspect
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from jsonquay.queries import (
    audits,
    damaged,
    drills,
    estimates,
    loads,
    maintenance,
    scans,
    schemas,
    streams,
    tables,
)
from jsonquay.session import create_local_dataframe
from jsonquay.sources.snapshot import SCHEMAS

_MODULES = (
    audits,
    damaged,
    drills,
    estimates,
    loads,
    maintenance,
    scans,
    schemas,
    streams,
    tables,
)

QUERIES = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if name[0] != "_"
    and list(inspect.signature(function).parameters)[:2] == ["spark", "sf_dir"]
}

DUCKDB_SQL = {
    name: sql
    for name, function in QUERIES.items()
    if (sql := getattr(inspect.getmodule(function), f"{name.upper()}_SQL", None))
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array": pa.list_(
        pa.struct({"column_name": pa.string(), "column_type": pa.string()})
    ),
}


def write_snapshot(folder, **rows_by_table):
    """Write row tuples as Parquet snapshot tables. Omitted tables are written empty."""
    for name, schema_ddl in SCHEMAS.items():
        column_defs = [
            column.split() for column in schema_ddl.partition("<")[0].split(",")
        ]
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type]) for column, data_type in column_defs
        )
        rows = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, ())]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def write_tree(folder, contents_by_path):
    """Write text or bytes to each relative path under ``folder``."""
    folder.mkdir(parents=True, exist_ok=True)
    for path, content in contents_by_path.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


def create_lines_df(spark, texts, feed="feed"):
    """Create a single-batch ``raw_lines`` DataFrame with one row per text."""
    rows = [
        (1, line_no, feed, datetime(2025, 3, 1), text)
        for line_no, text in enumerate(texts, 1)
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["raw_lines"])


def create_pairs_df(spark, pairs):
    return create_local_dataframe(spark, pairs, "id string, name string")


def row_multiset(rows):
    """Return a multiset of rows from a DataFrame or an iterable of tuples."""
    if hasattr(rows, "collect"):
        rows = rows.collect()
    return Counter(tuple(map(_normalize_float, row)) for row in rows)


def _normalize_float(value):
    if isinstance(value, list):
        return tuple(value)
    return float(f"{value:.14g}") if isinstance(value, float) else value


def run_duckdb_sql(sql, data_dir):
    """Run a DuckDB query on a snapshot and return its column names and row multiset."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(sql)
        return result.columns, row_multiset(result.fetchall())


def to_local_path(location):
    """Convert a location to a local path, stripping any ``file:`` scheme."""
    return Path(str(location).removeprefix("file:"))


def data_files(location):
    """Return the contents of each non-hidden file under ``location``, keyed by relative path."""
    root = to_local_path(location)
    relative_paths = (
        path.relative_to(root) for path in root.rglob("*") if path.is_file()
    )
    return {
        str(path): (root / path).read_bytes()
        for path in relative_paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }


def get_parquet_codecs(location):
    """Return the compression codecs recorded in the Parquet footers under ``location``."""
    footers = [
        pq.read_metadata(to_local_path(location) / name)
        for name in data_files(location)
    ]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def get_physical_plan(df):
    """Return the physical plan, which is final once the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()
