"""Encode whole texts through their distinct chunks.

A word-boundary tokenizer gives a chunk (white space and the run of visible characters after it, up
to a punctuation mark) the same ids wherever it stands, so each distinct chunk of a batch is encoded
once and the ids of a text are gathered from its chunks' ids.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A blank or line feed after a visible character always starts a new token, in every split pattern used here.
# These are the last bytes of visible characters in UTF-8. The bytes that end a white-space character
# are left out, so after some signs a chunk goes on, which costs time only.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = _VISIBLE[0x8B:0xC0] = True
_VISIBLE[[0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = False

# A letter and one of these marks after it never share a token either. Marks that stand in special tokens are left out.
_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = True
_MARK[list(b".,;:!?%&$#*\"'()")] = True

# First bytes of two-byte characters: all but those of C2 are visible, and those of C3 to C9 are letters except × and ÷.
_TWO_BYTES, _TWO_BYTE_LETTER = np.zeros(256, bool), np.zeros(256, bool)
_TWO_BYTES[0xC3:0xE0] = _TWO_BYTE_LETTER[0xC3:0xCA] = True

# Texts are encoded in groups of about this many bytes, so that a worker's memory stays bounded.
GROUP_BYTES = 8_000_000

# Chunks remembered between groups: at most two generations of this many.
REMEMBERED = 150_000

# Longer chunks, in bytes, are not remembered.
LONGEST_REMEMBERED = 100


def split_chunks(texts: pa.StringArray) -> pa.ListArray:
    """Each text as a list of chunks whose concatenation is the text; none for an empty text."""
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2] or pa.py_buffer(b"")
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    visible, letter = _VISIBLE[raw], _LETTER[raw]
    visible[1:] |= _TWO_BYTES[raw[:-1]]
    letter[1:] |= _TWO_BYTE_LETTER[raw[:-1]] & (raw[1:] != 0x97) & (raw[1:] != 0xB7)
    begins = np.zeros(len(raw) + 1, bool)
    begins[1:-1] = ((raw[1:] == 0x20) | (raw[1:] == 0x0A)) & visible[:-1] | _MARK[raw[1:]] & letter[:-1]
    begins[bounds - bounds[0]] = True
    starts = np.flatnonzero(begins).astype(np.int32)
    lists = np.searchsorted(starts, bounds - bounds[0]).astype(np.int32)
    chunks = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts + bounds[0]), data)
    return pa.ListArray.from_arrays(pa.array(lists), chunks)


class ChunkEncoder:
    """Token ids of texts. ``encode_many`` gives the ids of each chunk of a list, as uint32 bytes."""

    def __init__(self, encode_many: Callable[[list[str]], list[bytes]], remembered: int = REMEMBERED):
        self._encode_many, self._remembered = encode_many, remembered
        # Remembered chunks and, at the same places, their ids.
        self._young = self._old = pa.array([], pa.string())
        self._young_ids = self._old_ids = pa.array([], pa.large_binary())

    def _ids_of(self, chunks: pa.StringArray) -> pa.LargeBinaryArray:
        """The ids of distinct ``chunks``; only those not remembered are encoded."""
        at = pc.index_in(chunks, value_set=pa.concat_arrays([self._young, self._old]))
        unknown = at.is_null().to_numpy(zero_copy_only=False)
        new = self._encode_many(chunks.filter(pa.array(unknown)).to_numpy(zero_copy_only=False).tolist())
        at = at.fill_null(0).to_numpy().astype(np.int64)
        at[unknown] = len(self._young) + len(self._old) + np.arange(len(new))
        ids = pa.concat_arrays([self._young_ids, self._old_ids, pa.array(new, pa.large_binary())]).take(pa.array(at))
        if len(self._young) >= self._remembered:
            self._old, self._old_ids = self._young, self._young_ids
            self._young, self._young_ids = self._young[:0], self._young_ids[:0]
        short = pc.binary_length(chunks).to_numpy() <= LONGEST_REMEMBERED
        added = np.flatnonzero(short & (at >= len(self._young)))[: self._remembered - len(self._young)]
        self._young = pa.concat_arrays([self._young, chunks.take(pa.array(added))])
        self._young_ids = pa.concat_arrays([self._young_ids, ids.take(pa.array(added))])
        return ids

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the texts' bounds in it (one more than texts)."""
        chunks = split_chunks(texts)
        coded = pc.list_flatten(chunks).dictionary_encode()
        pieces = self._ids_of(coded.dictionary)
        sizes = pc.binary_length(pieces).to_numpy() // 4
        flat = np.frombuffer(pieces.buffers()[2] or b"", "<u4")
        first = np.cumsum(sizes) - sizes
        codes = coded.indices.to_numpy()
        count = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(count)])
        ids = flat[np.repeat(first[codes] - ends[:-1], count) + np.arange(ends[-1])]
        per_text = np.concatenate([[0], np.cumsum(pc.list_value_length(chunks).to_numpy())])
        return ids, ends[per_text]


def in_groups(texts: pa.Array, most: int = GROUP_BYTES) -> Iterator[pa.StringArray]:
    """Consecutive runs of ``texts`` of about ``most`` bytes each (a longer text stands alone), nulls as ''."""
    texts = pc.fill_null(texts, "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


# A chunk of Latin letters and closing punctuation: one word, and one run of signs if there are any.
_WORD = re.compile(r"([ \n]?)([A-Za-zÀ-ÖØ-öø-įĲ-ɏ]+)([.,!?:;]*)")


@lru_cache(maxsize=4)
def library_encoder(path: str) -> ChunkEncoder:
    """An encoder that takes the ids of chunks from the tokenizers library, without special tokens added.

    ``path`` is a JSON file of the library with a byte-level BPE model. Words of Latin letters go
    straight to the model, which is much faster than the whole tokenizer; all other chunks take the latter.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    lower = "Lowercase" in json.dumps(spec["normalizer"])
    symbols = dict(enumerate(byte_symbols()))
    blank = symbols[ord(" ")] if spec["pre_tokenizer"]["type"] == "ByteLevel" else ""
    to_ids, pack = tokenizer.model.tokenize, struct.Struct("<I").pack

    def of_model(token: str) -> bytes:
        return b"".join([pack(t.id) for t in to_ids(token)])

    signs: dict[str, bytes] = {"": b""}
    line_feed = of_model(symbols[ord("\n")]) if blank else b""
    words: dict[str, bytes] = {}

    def encode_many(chunks: list[str]) -> list[bytes]:
        out: list[bytes] = [b""] * len(chunks)
        others = []
        for i, chunk in enumerate(chunks):
            if m := _WORD.fullmatch(chunk):
                lead, word, end = m.groups()
                word = word.lower() if lower else word
                if not word.isascii():
                    word = word.encode().decode("latin-1").translate(symbols)
                if end not in signs:
                    signs[end] = of_model(end)
                word = blank + word if lead == " " else word
                if (ids := words.get(word)) is None:
                    if len(words) >= REMEMBERED:
                        words.clear()
                    ids = words[word] = of_model(word)
                out[i] = (line_feed if lead == "\n" else b"") + ids + signs[end]
            else:
                others.append(i)
        for a in range(0, len(others), 10_000):
            part = others[a : a + 10_000]
            for i, e in zip(part, tokenizer.encode_batch_fast([chunks[i] for i in part], add_special_tokens=False), strict=True):
                out[i] = np.array(e.ids, "<u4").tobytes()
        return out

    return ChunkEncoder(encode_many, 3 * REMEMBERED)


def each_ids(encoder: ChunkEncoder, texts: pa.Array) -> Iterator[np.ndarray]:
    """The ids of each text in turn; a null text has those of ''."""
    for group in in_groups(texts):
        ids, bounds = encoder.encode(group)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield ids[a:b]


@lru_cache(maxsize=4)
def token_bytes(path: str) -> list[bytes]:
    """The bytes that each token id of a byte-level vocabulary without word ends stands for."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    value = {s: b for b, s in enumerate(byte_symbols())}
    names = {i: bytes([value[c] for c in t]) for t, i in spec["model"]["vocab"].items()}
    names |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return [names[i] for i in range(len(names))]
