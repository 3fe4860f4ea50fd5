"""Non-recursive strict JSON handling for the rare inputs that exceed Spark's parser limits.

Spark's parser rejects member names longer than 50,000 characters and would overflow the stack on
values nested hundreds of levels deep. Everything in this module runs on executors.
"""

import json
import re
from collections.abc import Callable
from typing import Any, NoReturn

from pyspark.sql.types import VariantVal

from jsonquay.functions.json_text import SENTINEL_ESCAPES, SENTINEL

# Values nested beyond this depth are passed to Spark as a single sentinel-wrapped string.
_MAX_BUILD_DEPTH = 100

_WHITESPACE = re.compile(r"[ \t\r\n]*")
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")
_CLOSING_BRACKETS = {list: "]", dict: "}"}


class Number(str):
    """A JSON number stored as its original source text."""


def decode(text: str, start: int = 0) -> tuple[Any, int]:
    """Return the JSON value at ``start`` and its end offset. Raise ``ValueError`` if invalid."""
    decoder = json.JSONDecoder(
        parse_int=Number, parse_float=Number, parse_constant=_reject_constant
    )
    try:
        return decoder.raw_decode(text, start)
    except RecursionError:
        return _decode_with_stack(decoder, text, start)


def decode_all(text: str) -> list[Any]:
    """Decode JSON values separated only by optional whitespace. Raise ``ValueError`` if invalid."""
    values, end = [], 0
    while (start := skip_whitespace(text, end)) < len(text):
        value, end = decode(text, start)
        values.append(value)
    return values


def skip_whitespace(text: str, start: int) -> int:
    """Return the first non-whitespace offset at or after ``start``."""
    return _WHITESPACE.match(text, start).end()


def replace_lone_surrogates(text: str) -> str:
    """Replace each unpaired surrogate with U+FFFD."""
    return _LONE_SURROGATE.sub("\ufffd", text)


def to_compact_json(value: Any) -> str:
    """Serialize a value as compact JSON with sorted keys and no trailing fractional zeros."""
    return _serialize(value, _strip_trailing_zeros, None)


def to_variant(value: Any, protected: bool) -> dict[str, bytes]:
    """Encode a value as a binary Spark variant. Wide numbers are rounded unless ``protected``."""

    def format_number(spelling: str) -> str:
        trimmed = _strip_trailing_zeros(spelling)
        if len(trimmed) < 19 and "e" not in trimmed.lower():
            return trimmed
        return (
            f'"{SENTINEL}{trimmed}{SENTINEL}"'
            if protected
            else json.dumps(float(trimmed))
        )

    variant = VariantVal.parseJson(_serialize(value, format_number, _MAX_BUILD_DEPTH))
    return {"value": variant.value, "metadata": variant.metadata}


def _reject_constant(word: str) -> NoReturn:
    raise ValueError(f"{word} is not JSON")


def _decode_with_stack(
    decoder: json.JSONDecoder, text: str, pos: int
) -> tuple[Any, int]:
    def expect_token(token: str, offset: int) -> int:
        if not text.startswith(token, offset):
            raise json.JSONDecodeError(f"Expecting {token}", text, offset)
        return offset + 1

    parents: list[list | dict] = []
    keys: list[str] = []
    while True:
        pos = skip_whitespace(text, pos)
        if parents and type(parents[-1]) is dict:
            key, pos = json.decoder.scanstring(text, expect_token('"', pos))
            keys.append(key)
            pos = skip_whitespace(text, expect_token(":", skip_whitespace(text, pos)))
        if text.startswith(("[", "{"), pos):
            value = [] if text[pos] == "[" else {}
            pos = skip_whitespace(text, pos + 1)
            if not text.startswith(_CLOSING_BRACKETS[type(value)], pos):
                parents.append(value)
                continue
            pos += 1
        else:
            value, pos = decoder.raw_decode(text, pos)
        while parents:
            if type(parents[-1]) is dict:
                parents[-1][keys.pop()] = value
            else:
                parents[-1].append(value)
            pos = skip_whitespace(text, pos)
            if text.startswith(",", pos):
                pos += 1
                break
            value = parents.pop()
            pos = expect_token(_CLOSING_BRACKETS[type(value)], pos)
        else:
            return value, pos


def _strip_trailing_zeros(spelling: str) -> str:
    return re.sub(r"(?:(\.\d*[1-9])0*|\.0+)(?!\d)", r"\1", spelling)


def _serialize(
    value: Any, format_number: Callable[[str], str], max_depth: int | None
) -> str:
    chunks, stack = [], [(value, 0)]
    while stack:
        value, depth = stack.pop()
        if depth is None:
            chunks.append(value)
        elif type(value) is Number:
            chunks.append(format_number(value))
        elif type(value) not in _CLOSING_BRACKETS:
            chunks.append(json.dumps(value, ensure_ascii=False))
        elif depth == max_depth:
            chunks.append(
                f'"{SENTINEL}{to_compact_json(value).translate(str.maketrans(SENTINEL_ESCAPES))}{SENTINEL}"'
            )
        else:
            is_object = type(value) is dict
            chunks.append("{" if is_object else "[")
            stack.append((_CLOSING_BRACKETS[type(value)], None))
            keys = sorted(value) if is_object else range(len(value))
            for key in reversed(keys):
                prefix = f"{json.dumps(key, ensure_ascii=False)}:" if is_object else ""
                stack += [
                    (value[key], depth + 1),
                    (prefix if key == keys[0] else f",{prefix}", None),
                ]
    return replace_lone_surrogates("".join(chunks))
