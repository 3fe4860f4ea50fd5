"""Recover records from the few inputs that Spark's JSON parser rejects. Runs on executors."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from jsonquay.functions.deep_json import (
    decode,
    decode_all,
    skip_whitespace,
    replace_lone_surrogates,
)

_WHITESPACE = " \t\r\n"
_ELEMENT_PREFIX = re.compile(r"[ \t\r\n]*[\[,][ \t\r\n]*")
_OPENING_BRACKET = re.compile(r"[\[{]")
_LENIENT_TOKEN = re.compile(
    r"""(?P<string>"(?:[^"\\]++|\\.)*+")
      | (?P<single_quotes>'(?:[^'\\]++|\\.|'(?!\s*(?:[,:\]}]|\Z)))*+')
      | (?P<cut_string>["'].*)
      | (?P<comments>//[^\n]*|/\*.*?(?:\*/|\Z))
      | (?P<bare_names>[^\W\d]\w*+(?=\s*:))
      | (?P<other>[\[\]{}:,]|[^\[\]{}:,\s"']+)""",
    re.VERBOSE | re.DOTALL,
)
# Literals from other languages, mapped to their JSON equivalent or to null if there is none.
_NON_JSON_LITERALS = {
    "True": "true",
    "False": "false",
    "None": "null",
    "undefined": "null",
    "NaN": "null",
    "Infinity": "null",
    "-Infinity": "null",
}


class RepairedRecord(NamedTuple):
    """A record as strict JSON, with the repairs applied and whether any members were lost."""

    line_text: str
    repairs: list[str]
    is_partial: bool


def complete_elements_end(body: str) -> int | None:
    """Return the end offset of a truncated array's last complete element, otherwise None."""
    if not _is_truncated(body):
        return None
    return max((end for _, end in _element_spans(body)), default=None)


def repair_records(text: str) -> list[RepairedRecord]:
    """Recover records from malformed JSON. Truncated members are dropped, never guessed."""
    repairs: set[str] = set()
    while text.lstrip(_WHITESPACE).startswith('"') and _is_valid(text):
        text = replace_lone_surrogates(decode_all(text)[0])
        repairs.add("encoded")

    records: list[tuple[str, bool]] = []
    position = 0
    while opening := _OPENING_BRACKET.search(text, position):
        skipped = text[position : opening.start()]
        value, position, record_truncated = _repair_value(
            text, opening.start(), repairs
        )
        valid = _is_valid(value)
        if skipped.strip(_WHITESPACE) or not valid:
            repairs.add("stray_text")
        if not valid:
            continue
        if records:
            repairs.add("several_values")
        elements = (
            [value]
            if value[0] == "{"
            else [value[a:b] for a, b in _element_spans(value)]
        )
        for index, element in enumerate(elements, 1):
            is_partial = record_truncated and index == len(elements)
            if element[0] != "{":
                repairs.add("stray_elements")
            elif element != "{}" or not is_partial:
                records.append((element, is_partial))
    if text[position:].strip(_WHITESPACE):
        repairs.add("stray_text")
    repair_types = sorted(repairs) or ["wrong_layout"]
    return [
        RepairedRecord(record, repair_types, is_partial)
        for record, is_partial in records
    ]


def _repair_value(text: str, start: int, repairs: set[str]) -> tuple[str, int, bool]:
    """Repair the object or array at ``start``; return (JSON text, end offset, record truncated)."""
    record_depth = 1 if text[start] == "{" else 2
    tokens: list[str] = []
    closers: list[str] = []
    complete_count, closing_suffix = 0, ""
    for match in _LENIENT_TOKEN.finditer(text, start):
        token = _normalize_token(match, repairs)
        if not token:
            continue
        if token == "," and len(closers) <= record_depth:
            complete_count = len(tokens)
            closing_suffix = "".join(reversed(closers))
        if token in ("[", "{"):
            closers.append("]" if token == "[" else "}")
        elif token in ("]", "}"):
            closers.pop()
            if tokens[-1] == ",":
                tokens.pop()
                repairs.add("trailing_commas")
        tokens.append(token)
        if not closers:
            return " ".join(tokens), match.end(), False
        # A number may be truncated, so it only counts as complete once a comma follows.
        is_complete = token[0] == '"' or token in ("true", "false", "null")
        if len(closers) <= record_depth and (
            token in "[]{}" or is_complete and tokens[-2] == ":"
        ):
            complete_count = len(tokens)
            closing_suffix = "".join(reversed(closers))
    repairs.add("unfinished")
    return (
        " ".join(tokens[:complete_count]) + closing_suffix,
        len(text),
        closing_suffix.startswith("}"),
    )


def _normalize_token(match: re.Match[str], repairs: set[str]) -> str:
    kind, token = match.lastgroup, match.group()
    if kind in ("single_quotes", "comments", "bare_names"):
        repairs.add(kind)
    if kind in ("cut_string", "comments"):
        return ""
    if kind == "bare_names":
        return f'"{token}"'
    if token in _NON_JSON_LITERALS:
        repairs.add("foreign_words")
        return _NON_JSON_LITERALS[token]
    if kind == "single_quotes":
        quote_map = {'"': '\\"', "\\'": "'"}
        token = '"{}"'.format(
            re.sub(r'\\.|"', lambda m: quote_map.get(m[0], m[0]), token[1:-1])
        )
    token, escape_count = re.subn(
        r"[\x00-\x1f]", lambda m: f"\\u{ord(m[0]):04x}", token
    )
    if escape_count:
        repairs.add("control_characters")
    return token


def _is_valid(text: str) -> bool:
    return _first_error_offset(text) is None


def _first_error_offset(text: str) -> int | None:
    try:
        end = skip_whitespace(text, decode(text, skip_whitespace(text, 0))[1])
    except ValueError as error:
        return getattr(error, "pos", 0)
    return end if end < len(text) else None


def _is_truncated(text: str) -> bool:
    """Check whether parsing fails only at end of input once the last token is completed."""
    suffixes = ["", '0000"', 'n"', "0"]
    for keyword in ("true", "false", "null"):
        suffixes += [
            keyword[i:] for i in range(1, len(keyword)) if text.endswith(keyword[:i])
        ]
    return any(
        _first_error_offset(text + suffix) == len(text + suffix) for suffix in suffixes
    )


def _element_spans(array: str) -> Iterator[tuple[int, int]]:
    end = 0
    while prefix := _ELEMENT_PREFIX.match(array, end):
        try:
            _, end = decode(array, prefix.end())
        except ValueError:
            return
        yield prefix.end(), end
