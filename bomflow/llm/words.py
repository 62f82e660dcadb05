"""Words of whole texts as numpy codes, each distinct word of a group of texts held once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bomflow.llm.chunks import in_groups

# Texts are split in groups of about this many bytes, so that a worker's memory stays bounded.
GROUP_BYTES = 16_000_000

_BLANK = 0x20
# Letters A-Z in lower case, every other ASCII character a blank, bytes of other characters unchanged.
_LETTERS = np.array(
    [b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else _BLANK for b in range(256)], np.uint8
)


def _latin(raw: np.ndarray) -> np.ndarray:
    """The bytes with every character but a-z and U+00C0 to U+00FF, which begin with the byte C3, turned into blanks."""
    wide = raw == 0xC3
    wide[1:] |= wide[:-1]
    return np.where((raw < 128) | wide, raw, _BLANK).astype(np.uint8)


def coded_words(texts: pa.Array, latin: bool = False) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For each group of texts: the distinct words, and for every word in order its place among them and its text's row.

    A word is a longest run of ASCII letters and characters beyond ASCII, with ``latin`` of those
    up to U+00FF from U+00C0 on only. A-Z are in lower case. A null text has no words.
    """
    first = 0
    for group in in_groups(texts, GROUP_BYTES):
        bounds = np.frombuffer(group.buffers()[1], np.int32)[group.offset : group.offset + len(group) + 1]
        data = group.buffers()[2]
        raw = _LETTERS[np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.empty(0, np.uint8)]
        plain = _latin(raw) if latin and len(raw) else raw
        split = pc.split_pattern(pa.StringArray.from_buffers(len(group), pa.py_buffer(bounds - bounds[0]), pa.py_buffer(plain)), " ")
        words = pc.list_flatten(split)
        real = pc.greater(pc.binary_length(words), 0)
        rows = np.repeat(np.arange(first, first + len(group)), pc.list_value_length(split).to_numpy())
        coded = words.filter(real).dictionary_encode()
        yield coded.dictionary, coded.indices.to_numpy().astype(np.int64), rows[real.to_numpy(zero_copy_only=False)]
        first += len(group)
