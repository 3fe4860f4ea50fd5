"""Recover records from input that a strict load rejects.

Spark filters out valid JSON first, so only malformed text reaches Python. No step shuffles.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from jsonquay.functions.damaged_json import complete_elements_end, repair_records
from jsonquay.functions.json_text import (
    array_layout,
    is_blank,
    is_object,
    starts_with_token,
    parse_single_value,
)
from jsonquay.functions.sql import let
from jsonquay.operators.oversized import extract_array_elements
from jsonquay.operators.records import (
    ID_AND_NAME,
    LINES,
    Field,
    Layout,
    parse_records,
    select_fields,
    with_record_count,
)

_REPAIRED_RECORD_FIELDS = {
    "line_text": pa.string(),
    "repairs": pa.list_(pa.string()),
    "is_partial": pa.bool_(),
}
_REPAIRED_RECORDS_TYPE = pa.list_(pa.struct(_REPAIRED_RECORD_FIELDS))


def unwrap_encoded(
    lines: DataFrame, fields: Sequence[Field] = ID_AND_NAME
) -> DataFrame:
    """Decode records encoded as JSON strings, reporting the encoding depth in ``layers``."""
    quote = '"'
    decoded = f"IF({starts_with_token('state.text', quote)}, string({parse_single_value('state.text')}), NULL)"
    decode_step = let(
        "content",
        decoded,
        "IF(content IS NULL, state, named_struct('text', content, 'layers', state.layers + 1))",
    )
    # Each layer escapes the inner quotes, so n layers put at least n * n / 2 characters before
    # the opening brace. This bounds the number of decoding iterations.
    prefix_length = "coalesce(nullif(instr(line_text, '{'), 0), length(line_text))"
    iterations = f"sequence(1, int(sqrt(2L * {prefix_length})))"
    initial_state = "named_struct('text', line_text, 'layers', 0)"
    unwrapped = lines.where(starts_with_token("line_text", quote)).selectExpr(
        "batch_id",
        "line_no",
        f"inline(array(aggregate({iterations}, {initial_state}, (state, i) -> {decode_step}))) AS (line_text, layers)",
    )
    keep = ["batch_id", "line_no", "layers"]
    return select_fields(unwrapped, LINES, fields, keep)


def salvage_truncated(
    files: DataFrame, fields: Sequence[Field] = ID_AND_NAME
) -> DataFrame:
    """Recover the complete objects from truncated arrays, along with their array positions."""
    malformed = files.where(
        f"{starts_with_token('body', '[')} AND json_array_length(body) IS NULL"
    )
    with_prefix_length = malformed.withColumn(
        "sound_length", F.arrow_udf(_valid_prefix_lengths, "int")("body")
    )
    repaired = with_prefix_length.selectExpr(
        "file_id", "concat(substr(body, 1, sound_length), ']') AS body"
    )
    elements = parse_records(
        repaired,
        Layout("body", array_layout, extract_array_elements),
        fields,
        whole=True,
    )
    return elements.where(is_object("record")).select(
        "file_id", "record_no", "fields.*"
    )


def repair_rejected(
    texts: DataFrame,
    layout: Layout,
    fields: Sequence[Field] = ID_AND_NAME,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Repair texts that do not match the layout and return the recoverable records.

    Each row includes ``record_no``, the ``repairs`` applied to its text, and ``is_partial``, which
    flags a truncated record that lost its trailing members.
    """
    text_column = layout.text_column
    rejected = with_record_count(texts, layout).where(
        f"record_count IS NULL AND NOT {is_blank(text_column)}"
    )
    repair_udf = F.arrow_udf(_repair_texts, from_arrow_type(_REPAIRED_RECORDS_TYPE))
    repaired = rejected.select(*keep, F.posexplode(repair_udf(text_column))).selectExpr(
        *keep, "pos + 1L AS place", "col.*"
    )
    return select_fields(
        repaired, LINES, fields, [*keep, "place AS record_no", "repairs", "is_partial"]
    )


def _valid_prefix_lengths(bodies: pa.Array) -> pa.Array:
    return pa.array(
        [complete_elements_end(body.as_py()) for body in bodies], pa.int32()
    )


def _repair_texts(texts: pa.Array) -> pa.Array:
    return pa.array(
        [repair_records(text.as_py()) for text in texts], _REPAIRED_RECORDS_TYPE
    )
