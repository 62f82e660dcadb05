"""Byte-pair encoding and decoding with a segment tree over the ranks of adjacent pairs.

Every word is a row of symbols. A leaf of its segment tree holds the merge rank of the pair that
starts at that symbol, with the position as tie-breaker, so the root is the leftmost pair of
lowest rank. Merging it changes three leaves, and their ancestors are updated in logarithmic
time, until no pair can be merged. The rows of a batch take their steps together, as numpy arrays.

The tokenizer file is a JSON file of the tokenizers library, with a BPE model, an end-of-word
suffix, lower-casing and no decoder: decoded text is the tokens joined by blanks.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from bomflow.llm.chunks import ChunkEncoder, byte_symbols, each_ids

_NONE = np.iinfo(np.int64).max

# Cells of the largest segment-tree table built at once.
_CELLS = 1 << 18


class SegmentTreeBpe:
    """The BPE model of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, self.special = spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        symbols = byte_symbols()
        self._inner = np.array([vocab[s] for s in symbols], np.int64)
        self._last = np.array([vocab[s + suffix] for s in symbols], np.int64)
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]], np.int64)
        order = np.argsort(pairs[:, 0] << 32 | pairs[:, 1])
        self._keys, self._ranks = (pairs[:, 0] << 32 | pairs[:, 1])[order], order
        self._merged = pairs[:, 2]
        names = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self._tokens = [names[i] for i in range(len(names))]
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._words = regex.compile(pattern.replace(r"^\s", r"^\p{White_Space}"))
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, or _NONE."""
        key = left << 32 | np.maximum(right, 0)
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where((self._keys[at] == key) & (left >= 0) & (right >= 0), self._ranks[at], _NONE)

    def _merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge the rows of ``symbols`` (padded with -1 to a power of two, and one more -1) in place; gone symbols turn -1."""
        n, width = symbols.shape[0], symbols.shape[1] - 1
        after = np.tile(np.arange(1, width + 2), (n, 1))
        after[:, width] = width
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), _NONE)
        rank = self._rank(symbols[:, :-1], symbols[:, 1:])
        tree[:, width:] = np.where(rank < _NONE, rank * width + np.arange(width), _NONE)
        level = width // 2
        while level:
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
            level //= 2
        s, nxt, prv, t = symbols.reshape(-1), after.reshape(-1), before.reshape(-1), tree.reshape(-1)
        rows = np.flatnonzero(tree[:, 1] < _NONE)
        while rows.size:
            cell, root = rows * (width + 1), rows * (2 * width)
            best = t[root + 1]
            at = best % width
            gone = nxt[cell + at]
            follow = nxt[cell + gone]
            s[cell + at] = self._merged[best // width]
            s[cell + gone] = -1
            nxt[cell + at] = follow
            prv[cell + follow] = at
            lead = prv[cell + at]
            lead = np.where(lead < 0, at, lead)
            t[root + width + gone] = _NONE
            for leaf in (at, lead):
                rank = self._rank(s[cell + leaf], s[cell + nxt[cell + leaf]])
                t[root + width + leaf] = np.where(rank < _NONE, rank * width + leaf, _NONE)
            for leaf in (gone, at, lead):
                node = leaf + width
                while node[0] > 1:
                    t[root + (node >> 1)] = np.minimum(t[root + node], t[root + (node ^ 1)])
                    node = node >> 1
            rows = rows[t[root + 1] < _NONE]
        return symbols

    def encode_words(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of each word, given as its UTF-8 bytes (not empty)."""
        out: list[np.ndarray] = [np.empty(0, np.uint32)] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        widths = 1 << np.maximum(1, np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
        for width in np.unique(widths):
            chosen = np.flatnonzero(widths == width)
            step = max(1, _CELLS // int(width))
            for i in range(0, len(chosen), step):
                part = chosen[i : i + step]
                size = sizes[part]
                raw = np.frombuffer(b"".join([words[j] for j in part]), np.uint8)
                table = np.full((len(part), int(width) + 1), -1, np.int64)
                table[np.arange(int(width) + 1) < size[:, None]] = self._inner[raw]
                table[np.arange(len(part)), size - 1] = self._last[raw[np.cumsum(size) - 1]]
                table = self._merge(table)
                left = table >= 0
                ids = table[left].astype("<u4")
                for j, piece in zip(part, np.split(ids, np.cumsum(left.sum(1))[:-1]), strict=True):
                    out[j] = piece
        return out

    def _pieces(self, chunk: str) -> Iterator[bytes | int]:
        """The chunk's words after normalisation, as bytes, and its special tokens, as ids."""
        parts = self._specials.split(chunk) if "<" in chunk and self.special else [chunk]
        for part in parts:
            if part in self.special:
                yield self.special[part]
                continue
            if part.isascii():
                part = part.lower()
            else:  # character by character: a final sigma is lower-cased as any other
                part = "".join([c.lower() for c in unicodedata.normalize("NFC", part)])
            for word in self._words.findall(part):
                yield word.encode("utf-8", "replace")

    def encode_many(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk as little-endian unsigned 32-bit integers."""
        pieces = [list(self._pieces(c)) for c in chunks]
        words = list(dict.fromkeys(p for ps in pieces for p in ps if isinstance(p, bytes)))
        ids = {w: e.tobytes() for w, e in zip(words, self.encode_words(words), strict=True)}
        return [b"".join([ids[p] if isinstance(p, bytes) else p.to_bytes(4, "little") for p in ps]) for ps in pieces]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids``, special ones too, joined by blanks."""
        tokens = self._tokens
        return " ".join([tokens[i] for i in ids.tolist()])


@lru_cache(maxsize=2)
def _model(path: str) -> tuple[SegmentTreeBpe, ChunkEncoder]:
    model = SegmentTreeBpe(path)
    return model, ChunkEncoder(model.encode_many)


def bpe_encode(text: Column, tokenizer: str) -> Column:
    """The token ids of a whole text, as little-endian unsigned 32-bit integers in a binary value.

    ``tokenizer`` is the tokenizer file's path, which every executor must be able to open. Special
    tokens are recognised in the text but none are added. A null or empty text has no ids.
    """

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _model(tokenizer)[1]
        for texts in batches:
            yield pa.array([ids.tobytes() for ids in each_ids(encoder, texts)], pa.binary())

    return encode(text)


def bpe_decode(ids: Column, tokenizer: str) -> Column:
    """The text of token ids as ``bpe_encode`` returns them; null ids give ''."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _model(tokenizer)[0]
        for values in batches:
            yield pa.array([model.decode(np.frombuffer(v or b"", "<u4")) for v in values.to_pylist()], pa.string())

    return decode(ids)


def bpe_round_trip(text: Column, tokenizer: str) -> Column:
    """A struct of a text's ``ids``, as ``bpe_encode`` returns them, and the text that they are ``decoded`` to.

    Both are done by the same Python worker, which holds the model once.
    """

    @F.arrow_udf("struct<ids: binary, decoded: string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, encoder = _model(tokenizer)
        for texts in batches:
            ids, decoded = [], []
            for each in each_ids(encoder, texts):
                ids.append(each.tobytes())
                decoded.append(model.decode(each))
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["ids", "decoded"])

    return both(text)
