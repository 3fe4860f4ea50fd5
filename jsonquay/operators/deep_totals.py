"""Control totals for JSON values that are nested too deeply to be stored as typed columns."""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from jsonquay.functions.deep_json import Number, to_compact_json, decode
from jsonquay.functions.sql import aliased_columns

_ROWS_PER_BATCH = 1000
_VALUE_SCHEMA = pa.schema(
    {"column_name": pa.string(), "amount": pa.float64(), "bytes": pa.int64()}
)


def compute_nested_totals(texts: DataFrame, types: DataFrame) -> DataFrame:
    """Compute totals for the fields under each ``path`` from its ``json`` and merged ``types``."""
    totals = (
        texts.select("path", "json")
        .mapInArrow(_measure_batches, from_arrow_schema(_VALUE_SCHEMA))
        .groupBy("column_name")
        .agg(
            *aliased_columns(
                value_count="count(*)", amount="sum(amount)", bytes="sum(bytes)"
            )
        )
    )
    return totals.join(
        types.where("data_type NOT IN ('struct', 'array')"), "column_name"
    ).selectExpr(
        "column_name AS field_path",
        "decode(data_type, 'string', 'text', 'boolean', 'boolean', 'number') AS field_kind",
        "value_count",
        "IF(data_type = 'string', double(bytes), amount) AS value_total",
    )


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    value_stats = (
        stats
        for batch in batches
        for row in batch.to_pylist()
        for stats in _iter_value_stats(**row)
    )
    while rows := list(islice(value_stats, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_VALUE_SCHEMA)))


def _iter_value_stats(path: str, json: str) -> Iterator[tuple[str, float, int]]:
    """Yield the path, magnitude and text size in bytes of each non-null value, deepest first."""
    nodes, sizes = [(path, decode(json)[0], None)], []
    for index, (path, value, _) in enumerate(nodes):
        if type(value) is dict:
            segments = (name.replace("~", "~0").replace("/", "~1") for name in value)
            nodes += [
                (f"{path}/{segment}", child, index)
                for segment, child in zip(segments, value.values())
            ]
            sizes.append(
                max(
                    2,
                    1 + sum(len(to_compact_json(name).encode()) + 2 for name in value),
                )
            )
        elif type(value) is list:
            nodes += [(f"{path}/*", child, index) for child in value]
            sizes.append(max(2, 1 + len(value)))
        else:
            sizes.append(len(to_compact_json(value).encode()))
    while nodes:
        (path, value, parent), size = nodes.pop(), sizes.pop()
        if parent is not None:
            sizes[parent] += size
        if value is not None:
            magnitude = abs(float(value)) if type(value) in (Number, bool) else 0.0
            yield path, magnitude, len(value.encode()) if type(value) is str else size
