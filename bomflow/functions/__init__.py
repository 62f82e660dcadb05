"""Column expressions: built-in Spark functions only, so they stay inside whole-stage codegen."""

from bomflow.functions.codes import is_valid_code, normalize_code
from bomflow.functions.paths import (
    ancestor_keys,
    depth,
    parent_path,
    root_key,
    segment_key,
    segments,
    strip_trailing_sep,
)
from bomflow.functions.text import strip_banner
from bomflow.functions.times import (
    extraction_time,
    extraction_time_text,
    malformed_time_reason,
    run_timestamp,
    run_timestamp_text,
)

__all__ = [
    "ancestor_keys",
    "depth",
    "extraction_time",
    "extraction_time_text",
    "is_valid_code",
    "malformed_time_reason",
    "normalize_code",
    "parent_path",
    "root_key",
    "run_timestamp",
    "run_timestamp_text",
    "segment_key",
    "segments",
    "strip_banner",
    "strip_trailing_sep",
]
