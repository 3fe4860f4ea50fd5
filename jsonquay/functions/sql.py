"""Helpers for quoting and building Spark SQL expressions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one column per SQL expression, aliased to its keyword name."""
    return [F.expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]


def literal(value: str) -> str:
    """Quote ``value`` as a SQL string literal, preventing ``${...}`` variable substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def identifier(name: str) -> str:
    """Quote an identifier so that keywords, dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def matches(text: str, pattern: str) -> str:
    """Check whether the Java regex ``pattern`` matches anywhere in ``text``."""
    return f"({text} RLIKE {literal(pattern)})"


def substitute(text: str, pattern: str, replacement: str) -> str:
    """Replace every match of the Java regex ``pattern`` in ``text``."""
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def ascii_lower(text: str) -> str:
    """Lowercase A-Z only. Unlike ``lower``, this leaves non-ASCII letters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def utf8_text(content: str) -> str:
    """Decode bytes as UTF-8, or return NULL if they are invalid."""
    return f"try_validate_utf8(CAST({content} AS STRING))"
