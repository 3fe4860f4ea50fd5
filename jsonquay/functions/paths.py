"""SQL expressions for slash-separated relative paths."""

from jsonquay.functions.sql import let, literal, substitute


def is_hidden(path: str) -> str:
    """Check whether a segment starts with ``_`` or ``.``, as in marker files and temporary output."""
    return f"contains(replace(concat('/', {path}), '/.', '/_'), '/_')"


def depth(path: str) -> str:
    """Count the file's ancestor folders."""
    return f"(length({path}) - length(replace({path}, '/', '')))"


def parent_folder(path: str) -> str:
    """Return the parent folder, or an empty string for a top-level file."""
    return substitute(path, r"/?[^/]*\z", "")


def is_within(path: str, source: str) -> str:
    """Check whether ``path`` equals or is under ``source``, which may have a trailing slash."""
    return f"startswith(concat({path}, '/'), {literal(source.removesuffix('/') + '/')})"


def self_and_ancestors(path: str) -> str:
    """Return the path and its ancestors, so :func:`is_within` can be expressed as an equi-join."""
    return let(
        "segments",
        f"split({path}, '/')",
        "transform(segments, (segment, i) -> array_join(slice(segments, 1, i + 1), '/'))",
    )
