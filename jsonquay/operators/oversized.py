"""Python fallback parser for potentially valid JSON that exceeds Spark's parser limits.

A text is sent to Python only if it is long enough to exceed one of those limits and Spark rejects
it. The limits therefore affect where a text is parsed, but never the result.
"""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, VariantType

from jsonquay.functions.deep_json import decode_all, to_variant
from jsonquay.functions.json_text import may_exceed_limits

_RECORDS_TYPE = ArrayType(VariantType())


def parse_oversized_records(
    text: str, records_in: Callable[[list[Any]], list[Any] | None], protected: bool
) -> Column:
    """Parse oversized JSON and return the records extracted by ``records_in`` as variants.

    Returns NULL for text that is not oversized.
    """
    return_type = to_arrow_type(_RECORDS_TYPE)

    def parse(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), return_type)
        record_lists = (records_in(_decode_values(text)) for text in texts.to_pylist())
        variants = [
            records and [to_variant(record, protected) for record in records]
            for records in record_lists
        ]
        return pa.array(variants, return_type)

    return F.arrow_udf(parse, _RECORDS_TYPE)(_text_if_oversized(text))


def count_oversized_values(text: str) -> Column:
    """Count the top-level values in oversized JSON.

    Returns 0 unless the text is a single value or a sequence of objects and arrays.
    """

    def count(texts: pa.Array) -> pa.Array:
        decoded = map(_decode_values, texts.to_pylist())
        counts = [
            len(values) * (len(values) == 1 or set(map(type, values)) <= {list, dict})
            for values in decoded
        ]
        return pa.array(counts, pa.int32())

    return F.arrow_udf(count, "int")(_text_if_oversized(text))


def extract_line_records(values: list[Any]) -> list[Any] | None:
    """Return a line's records, or None unless it contains exactly one object."""
    return values if list(map(type, values)) == [dict] else None


def extract_array_elements(values: list[Any]) -> list[Any] | None:
    """Return the elements of a single top-level array, or None for any other input."""
    return values[0] if list(map(type, values)) == [list] else None


def extract_document_records(values: list[Any]) -> list[Any] | None:
    """Return the records of a single document, or None for any other input."""
    return documents(values) if len(values) == 1 else None


def documents(values: list[Any]) -> list[Any] | None:
    """Return the records of one or more concatenated documents, or None for any other input."""
    records = [
        item for value in values for item in (value if type(value) is list else [value])
    ]
    return records if values and set(map(type, records)) <= {dict} else None


def _text_if_oversized(text: str) -> Column:
    return F.expr(f"IF({may_exceed_limits(text)}, {text}, NULL)")


def _decode_values(text: str | None) -> list[Any]:
    try:
        return decode_all(text) if text else []
    except ValueError:
        return []
