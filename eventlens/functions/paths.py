"""Column expressions for slash-separated paths. Names are never decoded, escaped or trimmed."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    length,
    like,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    substring_index,
    transform,
    translate,
    try_element_at,
    url_decode,
    when,
)

from eventlens.functions.columns import ColumnOrName, as_column


def base_name(path: ColumnOrName) -> Column:
    """Return the last segment of a path."""
    return substring_index(path, "/", -1)


def join_path(directory: ColumnOrName, name: ColumnOrName) -> Column:
    """Join ``directory`` and ``name``, adding a slash unless the directory ends with one."""
    separator = when(as_column(directory).endswith("/"), "").otherwise("/")
    return concat(directory, separator, name)


def normalize_path(path: ColumnOrName) -> Column:
    """Normalize a relative path: drop empty and ``.`` segments and resolve non-leading ``..``."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        should_pop = (segment == "..") & (try_element_at(acc, lit(-1)) != "..")
        parent = F.slice(acc, 1, size(acc) - 1)
        return when(should_pop, parent).otherwise(array_append(acc, segment))

    segments = F.filter(split(path, "/"), lambda segment: ~segment.isin("", "."))
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )


def relative_to(path: ColumnOrName, directory: str) -> Column:
    """Return ``path`` relative to ``directory``, which must be one of its ancestors."""
    return substr(path, lit(len(directory.rstrip("/")) + 2))


def depth(path: ColumnOrName) -> Column:
    """Count the slashes in a path."""
    return length(path) - length(replace(path, lit("/")))


def ancestors(path: ColumnOrName) -> Column:
    """Return the prefix before each slash: ``/a/b/c`` gives ``""``, ``/a`` and ``/a/b``."""
    segments = split(path, "/")
    directories = F.slice(segments, 1, depth(path))
    return transform(
        directories, lambda _, i: array_join(F.slice(segments, 1, i + 1), "/")
    )


def glob_base_dir(pattern: ColumnOrName) -> Column:
    """Return the deepest of a glob pattern's ``ancestors`` that has no wildcard."""
    return regexp_extract(pattern, r"\A([^*?]*)/", 1)


def matches_glob(path: ColumnOrName, pattern: ColumnOrName) -> Column:
    """Check whether the entire path matches a glob pattern.

    ``*`` matches any number of non-slash characters and ``?`` matches exactly one. Requiring the
    path and pattern to have equal depth prevents a wildcard from matching a slash.
    """
    like_pattern = translate(regexp_replace(pattern, r"[\\%_]", r"\\$0"), "*?", "%_")
    return (depth(path) == depth(pattern)) & like(path, like_pattern)


def decode_file_path(uri: Column) -> Column:
    """Percent-decode a scan's ``_metadata.file_path`` to match the paths in a file listing."""
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    path = when(uri.contains("%"), decoded).otherwise(uri)
    return replace(path, lit(":///"), lit(":/"))
