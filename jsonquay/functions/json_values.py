"""Convert parsed JSON values (``VARIANT``) to column values.

A missing member is SQL NULL and a JSON null is a variant null. A value that cannot be converted
to the requested type yields NULL rather than an error.
"""

import re

from jsonquay.functions.json_text import SENTINEL_ESCAPES, SENTINEL
from jsonquay.functions.sql import let, literal, matches, substitute

# The possible types of a non-null value, in alphabetical order.
VALUE_TYPES = ("array", "boolean", "number", "object", "string")

_UTC_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?Z\z"
_QUOTED_INTEGER = r"\A-?\d++\z"
_QUOTED_DECIMAL = r"\A-?\d++(?:\.\d++)?\z"

# Spark sorts keys by UTF-16 code unit, which puts U+E000 to U+FFFF after all higher code points.
# Prefixing those characters, and U+D7FF itself, with U+D7FF restores code point order.
_SORT_MISMATCH_CHARS = r"[\x{D7FF}\x{E000}-\x{FFFF}]"


def get_member(value: str, *path: str) -> str:
    """Extract the member at ``path``. Names match exactly and may contain any character."""
    for name in path:
        if re.fullmatch(r"[\w ./-]+", name):
            json_path = literal(f'$["{name}"]')
            value = f"try_variant_get({value}, {json_path})"
        else:
            value = f"try_element_at({members(value)}, {literal(name)})"
    return value


def members(value: str) -> str:
    """Cast a JSON object to a map of member name to variant, ordered by name."""
    return f"try_cast({value} AS MAP<STRING, VARIANT>)"


def array_elements(value: str) -> str:
    """Cast a JSON array to an array of variants."""
    return f"try_cast({value} AS ARRAY<VARIANT>)"


def json_type(value: str, protected: bool = True) -> str:
    """Return the value's JSON type: one of :data:`VALUE_TYPES`, ``null`` or ``absent``.

    If wide numbers were not ``protected``, the check for string-encoded numbers is skipped.
    """
    # Keyed by the first three letters of Spark's type name for each non-string variant.
    type_map = (
        "map('', 'absent', 'VOI', 'null', 'BOO', 'boolean', 'ARR', 'array', 'OBJ', 'object',"
        " 'BIG', 'number', 'DEC', 'number', 'DOU', 'number')"
    )
    prefix = f"coalesce(substr(schema_of_variant({value}), 1, 3), '')"
    is_wide = f"{protected} AND startswith(CAST({value} AS STRING), '{SENTINEL}')"
    return f"coalesce(try_element_at({type_map}, {prefix}), IF({is_wide}, 'number', 'string'))"


def type_bit(type_name: str) -> str:
    """Map each value type to a bit flag and anything else to 0, for aggregation with ``bit_or``."""
    cases = " ".join(
        f"WHEN '{name}' THEN {1 << bit}" for bit, name in enumerate(VALUE_TYPES)
    )
    return f"CASE {type_name} {cases} ELSE 0 END"


def format_type_mask(mask: str) -> str:
    """Format a :func:`type_bit` bitmask as comma-separated type names, or NULL if it is empty."""
    type_names = ", ".join(
        f"IF(bit_get({mask}, {bit}) = 1, '{name}', NULL)"
        for bit, name in enumerate(VALUE_TYPES)
    )
    return f"IF({mask} > 0, concat_ws(',', {type_names}), NULL)"


def as_text(value: str) -> str:
    """Render as a decoded string, an exact number without trailing fractional zeros, or compact JSON."""
    text = f"CAST({value} AS STRING)"
    prefixed = substitute(text, _SORT_MISMATCH_CHARS, "\ud7ff$0")
    sorted_json = substitute(
        f"CAST(try_parse_json({prefixed}) AS STRING)", "\ud7ff(.)", "$1"
    )
    needs_sorting = (
        f"{may_be_out_of_order(text)} AND schema_of_variant({value}) != 'STRING'"
    )
    return _restore_wide_numbers(
        f"IF({needs_sorting}, coalesce({sorted_json}, {text}), {text})"
    )


def may_be_out_of_order(text: str) -> str:
    """Check whether Spark may have serialized members out of code point order."""
    return f"contains({text}, '{{') AND {matches(text, _SORT_MISMATCH_CHARS)}"


def may_be_rounded(text: str) -> str:
    """Check whether Spark may have serialized a double, indicated by a fraction or an infinity."""
    has_fraction = f"contains({text}, '.') AND " + matches(text, r"\d\.\d")
    return f"({has_fraction} OR contains({text}, 'Infinity'))"


def as_json(value: str) -> str:
    """Serialize a variant or map of variants as compact JSON, preserving numeric precision."""
    return _restore_wide_numbers(f"to_json({value})")


def as_text_array(value: str) -> str:
    """Convert each element of a JSON array with :func:`as_text`."""
    return f"transform({array_elements(value)}, element -> {as_text('element')})"


def as_boolean(value: str) -> str:
    """Cast a JSON boolean to ``BOOLEAN``."""
    return f"IF({json_type(value)} = 'boolean', CAST({value} AS BOOLEAN), NULL)"


def as_double(value: str) -> str:
    """Cast a JSON number to the nearest double."""
    return f"IF({json_type(value)} = 'number', try_cast({_scalar_text(value)} AS DOUBLE), NULL)"


def as_long(value: str) -> str:
    """Cast a JSON number to ``BIGINT`` if it is integral and fits in 64 bits. Never rounds."""
    text = _scalar_text(value)
    return (
        f"CASE WHEN {json_type(value)} != 'number' THEN NULL"
        f" WHEN {matches(text, '[eE]')} THEN {let('number', text, _is_integral_with_exponent('number'))}"
        f" ELSE try_cast({text} AS BIGINT) END"
    )


def as_timestamp(value: str) -> str:
    """Parse a UTC timestamp like ``2025-03-04T05:06:07Z``, with up to six fractional digits."""
    text = f"regexp_extract(CAST({value} AS STRING), {literal(_UTC_TIME)}, 0)"
    return f"try_cast({text} AS TIMESTAMP_NTZ)"


def coerce_long(value: str) -> str:
    """Like :func:`as_long`, but also accept a string of digits with an optional minus sign."""
    text = f"CAST({value} AS STRING)"
    return f"IF({matches(text, _QUOTED_INTEGER)}, try_cast({text} AS BIGINT), {as_long(value)})"


def coerce_double(value: str) -> str:
    """Cast a JSON number or decimal string to a double, if the result is finite."""
    text = _scalar_text(value)
    is_numeric = f"{json_type(value)} = 'number' OR {matches(text, _QUOTED_DECIMAL)}"
    number = f"try_cast({text} AS DOUBLE)"
    return f"IF(({is_numeric}) AND abs({number}) < double('Infinity'), {number}, NULL)"


def _scalar_text(value: str) -> str:
    return _restore_wide_numbers(f"CAST({value} AS STRING)")


def _restore_wide_numbers(text: str) -> str:
    """Undo the sentinel encoding of wide numbers and deeply nested values."""
    unescapes = {
        placeholder: character for character, placeholder in SENTINEL_ESCAPES.items()
    }
    for encoded, decoded in {
        f'"{SENTINEL}': "",
        f'{SENTINEL}"': "",
        **unescapes,
        SENTINEL: "",
    }.items():
        text = f"replace({text}, {literal(encoded)}, {literal(decoded)})"
    return text


def _is_integral_with_exponent(number: str) -> str:
    """Cast to ``BIGINT`` if the exponent moves the decimal point past the last non-zero digit."""
    mantissa = f"split_part(lower({number}), 'e', 1)"
    exponent = f"try_cast(split_part(lower({number}), 'e', 2) AS INT)"
    digits = f"translate({mantissa}, '-.', '')"
    significant_len = f"length(trim(TRAILING '0' FROM {digits}))"
    integer_len = f"length(replace(split_part({mantissa}, '.', 1), '-', ''))"
    return (
        f"CASE WHEN {significant_len} = 0 THEN 0L"
        f" WHEN {exponent} BETWEEN {significant_len} - {integer_len} AND {significant_len} + 19"
        f" THEN try_cast(try_cast({number} AS DECIMAL(19, 0)) AS BIGINT) END"
    )
