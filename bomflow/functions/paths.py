"""Materialised occurrence paths: ``/``-separated, root first, the occurrence itself last.

A segment is a part id of KEY_WIDTH characters, a dot and an instance number;
its lookup key is its first KEY_WIDTH characters (the whole segment when shorter).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bomflow.schemas import KEY_WIDTH, PATH_SEP


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_sep(c: Column | str, sep: str = PATH_SEP) -> Column:
    """The path without any trailing separators (Spark's split would keep empty tail segments)."""
    path = _col(c)
    return F.when(path.endswith(sep), F.regexp_replace(path, "(" + _quote(sep) + ")+\\z", "")).otherwise(path)


def _quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def segments(c: Column | str, sep: str = PATH_SEP) -> Column:
    """Array of segments, root first, after trailing separators are removed; empty segments are kept."""
    return F.split(strip_trailing_sep(c, sep), _quote(sep), -1)


def segment_key(segment: Column | str, width: int = KEY_WIDTH) -> Column:
    """Lookup key of a segment: its first ``width`` characters."""
    return F.substring(_col(segment), 1, width)


def ancestor_keys(c: Column | str, sep: str = PATH_SEP, width: int = KEY_WIDTH) -> Column:
    """Keys of all segments but the last, root first."""
    segs = segments(c, sep)
    return F.transform(F.slice(segs, 1, F.size(segs) - 1), lambda s: segment_key(s, width))


def depth(c: Column | str, sep: str = PATH_SEP) -> Column:
    """Number of segments after trailing separators are removed ('' has depth 1)."""
    return F.size(segments(c, sep))


def root_key(c: Column | str, sep: str = PATH_SEP, width: int = KEY_WIDTH) -> Column:
    """Key of the first segment, splitting on the separator as stored ('' when the path starts with it)."""
    return segment_key(F.substring_index(_col(c), sep, 1), width)


def parent_path(c: Column | str, sep: str = PATH_SEP) -> Column:
    """Everything before the last separator, after trailing separators are removed; null without one."""
    stripped = strip_trailing_sep(c, sep)
    last = F.substring_index(stripped, sep, -1)
    return F.when(
        F.instr(stripped, sep) > 0,
        F.left(stripped, F.length(stripped) - F.length(last) - F.lit(len(sep))),
    )
