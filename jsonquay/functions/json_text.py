"""Strict JSON (RFC 8259) parsing from text to ``VARIANT``, entirely in the JVM.

:data:`SENTINEL` is used to work around two limitations of Spark's parser:

* It stops after the first value and ignores the rest, silently dropping records. The text is
  therefore parsed inside a wrapper that ends with the sentinel, which only appears in the
  expected position if the parser consumed the entire input.
* It rounds *wide* numbers, those with an exponent or more than 38 digits, to a double.
  :func:`protect_wide_numbers` encodes them as sentinel-wrapped strings, which ``json_values``
  decodes back to numbers.

A *layout* is a function that parses text into an array of records, or NULL if the text does not
match that layout. Records are read in full or projected with :func:`projected_record_type`. The
rare inputs flagged by :func:`may_exceed_limits` fall back to ``deep_json``.
"""

import secrets
from collections.abc import Iterable

from jsonquay.functions.sql import identifier, let, literal, matches, substitute

# Randomly generated per process so it cannot collide with input data. It is never persisted.
SENTINEL = f"<{secrets.token_hex(8)}>"

FULL_RECORD_TYPE = "VARIANT"

# Placeholders for characters JSON would escape when a deeply nested value is encoded as a string.
SENTINEL_ESCAPES = {'"': f"{SENTINEL}(", "\\": f"{SENTINEL})"}

# Spark's default limit of 1,000 allows values that overflow the stack when serialized.
MAX_DEPTH = 640
_MAX_NAME_LENGTH = 50_000

_STRICT_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'maxNumLen', '2147483647', 'maxStringLen', '2147483647',"
    f" 'maxNestingDepth', '{MAX_DEPTH}', 'columnNameOfCorruptRecord', 'fault')"
)

# Possessive quantifiers keep Java regex matching linear and avoid stack overflows.
_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_WIDE_NUMBER_PREFIX = r"-?(?:[\d.]{39}|[\d.]++[eE])"
_NEXT_WIDE_NUMBER = (
    rf'\G((?:[^"\d-]++|{_STRING}|(?!{_WIDE_NUMBER_PREFIX})[-\d.]++)*+)'
    r"(-?(?:0|[1-9]\d*+))(?:(\.\d*[1-9])0*+|\.0++)?([eE][-+]?\d++)?"
    rf"(?={_WHITESPACE}(?:[,\]}}]|\z))"
)
_NEXT_CONTAINER_BOUNDARY = (
    rf'\G((?:[^"\]}}]++|{_STRING}|[\]}}](?!{_WHITESPACE}[\[{{]))*+[\]}}])'
)
_NEXT_LONE_SURROGATE = r"\G((?:[^\\]++|\\u[dD][89abAB]..\\u[dD][c-fC-F]|\\(?!u[dD][89a-fA-F]).)*+)\\u\p{XDigit}{4}"
_NEXT_SCALAR = (
    rf'\G((?:[^"\d-]++|{_STRING}(?={_WHITESPACE}:)|-?(?:9\d{{18}}|\d{{20}})\d*+(?![-.eE]))*+)'
    r'(?:(")(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
    r"|-?(?:0|[1-9]\d*+)(?=([.eE])?)(?:\.\d++)?(?:[eE][-+]?\d++)?(?=[\s,\]}]))"
)


def is_blank(text: str) -> str:
    """Check whether the text is empty or contains only JSON whitespace."""
    return matches(text, rf"\A{_WHITESPACE}\z")


def starts_with_token(text: str, token: str) -> str:
    """Check whether the first non-whitespace character is the given bracket or quote."""
    after_whitespace = matches(text, rf"\A{_WHITESPACE}\{token}")
    return f"(startswith({text}, '{token}') OR {after_whitespace})"


def is_object(value: str) -> str:
    """Check whether a variant is an object, using a cast that copies none of its members."""
    return f"(try_cast({value} AS STRUCT<`{SENTINEL}`: INT>) IS NOT NULL)"


def protect_wide_numbers(text: str) -> str:
    """Encode each wide number as a sentinel-wrapped string. Invalid JSON stays invalid.

    Escaped unpaired surrogates become U+FFFD; Spark would otherwise turn them into ``?``.
    """
    sanitized = substitute(text, _NEXT_LONE_SURROGATE, "$1\ufffd")
    # A wide number has a digit followed by an e, or 19 consecutive digits. Most inputs have
    # neither, and this pre-check is several times faster than the regex.
    masked = f"mask({text}, NULL, NULL, '0')"
    maybe_wide = (
        f"contains(replace(replace({masked}, '0E', '0e'), '{'0' * 19}', '0e'), '0e')"
    )
    maybe_surrogate = " OR ".join(
        f"contains({text}, {literal(prefix)})" for prefix in (r"\ud", r"\uD")
    )
    protected = substitute(
        sanitized, _NEXT_WIDE_NUMBER, f'$1"{SENTINEL}$2$3$4{SENTINEL}"'
    )
    return f"IF({maybe_wide} OR {maybe_surrogate}, {protected}, {text})"


def may_exceed_limits(text: str) -> str:
    """Check whether the text fails to parse and may exceed the depth or name length limit."""
    size = f"octet_length({text})"
    bracket_count = f"{size} - octet_length(replace(replace({text}, '['), '{{'))"
    is_large = f"{size} > {MAX_DEPTH} AND ({size} > {_MAX_NAME_LENGTH} OR {bracket_count} > {MAX_DEPTH} - 8)"
    # Nest slightly deeper than any layout does, in a member that is validated but not materialized.
    nested = f"""concat('{{"v":[[', {text}, ']]}}')"""
    return f"({is_large} AND {_parse_strict(nested, projected_record_type([SENTINEL]), 'true')} IS NULL)"


def normalize_to_shape(text: str) -> str:
    """Replace string and number values with fixed placeholders. Invalid JSON stays invalid.

    Integers that may overflow 64 bits are unchanged. Other numbers keep their point or exponent.
    """
    return substitute(text, _NEXT_SCALAR, r"$1$2\1$3\1$2")


def parse_single_value(text: str) -> str:
    """Parse the text as a variant, or return NULL unless it is exactly one JSON value."""
    return _parse_strict(text, "VARIANT")


def parse_concatenated_json(text: str) -> str:
    """Parse objects and arrays separated only by optional whitespace, or return NULL.

    A sentinel is inserted between adjacent closing and opening brackets. If the cause was a missing
    comma inside a value, the sentinel ends up nested and the top-level array is too short.
    """
    separator = f',"{SENTINEL}",'
    boundary_count = (
        f"((octet_length(separated) - octet_length({text})) DIV {len(separator)})"
    )
    sentinels = (
        f"filter(items, (item, i) -> i % 2 = 1 AND CAST(item AS STRING) = '{SENTINEL}')"
    )
    values = let(
        "items",
        array_layout("concat('[', separated, ']')"),
        f"IF(array_size(items) = 2 * {boundary_count} + 1 AND array_size({sentinels}) = {boundary_count},"
        " filter(items, (item, i) -> i % 2 = 0), NULL)",
    )
    sequence = let(
        "separated",
        substitute(text, _NEXT_CONTAINER_BOUNDARY, f"$1{separator}"),
        values,
    )
    return f"IF({starts_with_token(text, '{')} OR {starts_with_token(text, '[')}, {sequence}, NULL)"


def projected_record_type(names: Iterable[str]) -> str:
    """Build a struct type of the given members. Others are validated but not materialized."""
    return "STRUCT<{}>".format(
        ", ".join(f"{identifier(name)}: VARIANT" for name in names)
    )


def line_layout(text: str, record_type: str = FULL_RECORD_TYPE) -> str:
    """Parse one line of JSON Lines, which must be exactly one object."""
    return f"IF({starts_with_token(text, '{')}, {_parse_strict(text, record_type, 'array({})')}, NULL)"


def array_layout(text: str, record_type: str = FULL_RECORD_TYPE) -> str:
    """Parse exactly one array. Elements read as full records may be of any type."""
    # Each element is parsed separately, so the variant size limit applies per record.
    return _parse_strict(text, f"ARRAY<{record_type}>")


def document_layout(text: str, record_type: str = FULL_RECORD_TYPE) -> str:
    """Parse a multi-line document: exactly one object, or one array containing only objects."""
    elements = _require_object_elements(array_layout(text, record_type), record_type)
    return f"IF({starts_with_token(text, '[')}, {elements}, {line_layout(text, record_type)})"


def mixed_layout(text: str, record_type: str = FULL_RECORD_TYPE) -> str:
    """Parse any number of consecutive documents, including JSON Lines and concatenated objects."""
    elements = (
        f"flatten(transform({parse_concatenated_json(text)}, part -> coalesce("
        f"try_cast(part AS ARRAY<{record_type}>), array(try_cast(part AS {record_type})))))"
    )
    single_document = document_layout(text, record_type)
    return f"coalesce({single_document}, {_require_object_elements(elements, record_type)})"


def _parse_strict(text: str, value_type: str, template: str = "{}") -> str:
    """Parse exactly one JSON value and apply the SQL ``template`` to it, or return NULL."""
    wrapped = (
        f"""concat('{{"parts":{{"{SENTINEL}":', {text}, ',"{SENTINEL}end":null}}}}')"""
    )
    schema = literal(f"parts MAP<STRING, {value_type}>, fault STRING")
    is_valid = f"parsed.fault IS NULL AND map_keys(parsed.parts) = array('{SENTINEL}', '{SENTINEL}end')"
    return let(
        "parsed",
        f"from_json({wrapped}, {schema}, {_STRICT_OPTIONS})",
        f"IF({is_valid}, {template.format('map_values(parsed.parts)[0]')}, NULL)",
    )


def _require_object_elements(records: str, record_type: str) -> str:
    predicate = (
        is_object("element")
        if record_type == FULL_RECORD_TYPE
        else "element IS NOT NULL"
    )
    return let(
        "elements",
        records,
        f"IF(forall(elements, element -> {predicate}), elements, NULL)",
    )
