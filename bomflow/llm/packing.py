"""Pack tokenised documents into sequences of several context sizes, without padding.

The sizes (tiers) are powers of two up to the longest context. A document first fills whole
longest sequences; what remains goes to the smallest tier that holds it. Tiers are packed from the
longest down: each remainder opens a sequence of its tier, and the gap behind it is filled by the
longest remainders that fit and, when none does, by a piece cut from a shorter one. The last
tokens of a partition are cut into powers of two. Sequences are dealt to training steps of equal
token counts: sorted by size, powers of two always fill a step exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomflow.llm.chunks import each_ids, library_encoder

LONGEST = 2048
SMALLEST_TIER = 256

# Tokens packed together, and tokens of a training step.
BUFFER_TOKENS = 2_000_000
STEP_TOKENS = 64 * LONGEST

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, sequence_length int, step_id bigint, ids binary"
)
_ARROW = pa.schema(
    [(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")]
    + [("sequence_length", pa.int32()), ("step_id", pa.int64()), ("ids", pa.binary())]
)

# A piece: index of its document, first token, number of tokens.
Piece = tuple[int, int, int]


class _Remainders:
    """Pieces by length, with the longest that fits a gap found through a bit mask of the lengths present."""

    def __init__(self) -> None:
        self._by_length: dict[int, list[Piece]] = {}
        self._mask = 0

    def add(self, piece: Piece) -> None:
        self._by_length.setdefault(piece[2], []).append(piece)
        self._mask |= 1 << piece[2]

    def take(self, longest: int) -> Piece | None:
        """Remove and return a longest piece of at most ``longest`` tokens."""
        fits = self._mask & ((2 << longest) - 1)
        if not fits:
            return None
        length = fits.bit_length() - 1
        pieces = self._by_length[length]
        piece = pieces.pop()
        if not pieces:
            self._mask ^= 1 << length
        return piece


def pack(sizes: list[int], longest: int = LONGEST, smallest: int = SMALLEST_TIER) -> list[list[Piece]]:
    """Sequences of pieces that cover documents of the given sizes once; each sequence's length is a power of two."""
    sequences: list[list[Piece]] = []
    rest = _Remainders()
    for doc, size in enumerate(sizes):
        whole = size - size % longest
        sequences.extend([(doc, at, longest)] for at in range(0, whole, longest))
        if size > whole:
            rest.add((doc, whole, size - whole))
    tier = longest
    while (first := rest.take(longest)) is not None:
        while tier > smallest and first[2] <= tier // 2:
            tier //= 2
        sequence, gap = [first], tier - first[2]
        while gap:
            piece = rest.take(gap)
            if piece is None:
                piece = rest.take(longest)
                if piece is None:
                    break
                doc, at, size = piece
                rest.add((doc, at + gap, size - gap))
                piece = (doc, at, gap)
            sequence.append(piece)
            gap -= piece[2]
        if not gap:
            sequences.append(sequence)
            continue
        # Nothing is left to fill the last gap: cut what the sequence holds into powers of two.
        part, room = [], 1 << (tier - gap).bit_length() - 1
        left = tier - gap
        for doc, at, size in sequence:
            while size:
                n = min(size, room)
                part.append((doc, at, n))
                at, size, room, left = at + n, size - n, room - n, left - n
                if not room:
                    sequences.append(part)
                    part, room = [], 1 << max(left.bit_length() - 1, 0)
    return sequences


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece of a document, in its place in a sequence (see PIECE_SCHEMA).

    ``tokenizer`` is a file of the tokenizers library that every executor can open. ``end_id`` is
    appended to each document, so that an empty or null text is one token; every token lies in
    exactly one piece. A null id stays null, rows that repeat an id are packed each for itself,
    and other columns are not read. An empty table gives no rows.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = library_encoder(tokenizer), np.array([end_id], np.uint32)
        number = TaskContext.get().partitionId() << 36
        keys: list[int | None] = []
        ids: list[np.ndarray] = []
        held = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal number
            sequences = pack([len(x) for x in ids])
            lengths = [sum(p[2] for p in s) for s in sequences]
            order = sorted(range(len(sequences)), key=lambda i: -lengths[i])
            rows: list[tuple] = []
            first, tokens = number, 0
            for i in order:
                offset = 0
                for doc, at, size in sequences[i]:
                    piece = ids[doc][at : at + size].tobytes()
                    step = first + tokens // STEP_TOKENS
                    rows.append((keys[doc], at, size, len(ids[doc]), number, offset, lengths[i], step, piece))
                    offset += size
                number += 1
                tokens += offset
            for a in range(0, len(rows), 5000):
                columns = zip(*rows[a : a + 5000], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW, strict=True)], schema=_ARROW)

        for batch in batches:
            for key, own in zip(batch.column(0).to_pylist(), each_ids(encoder, batch.column(1)), strict=True):
                keys.append(key)
                ids.append(np.concatenate([own, end]))
                held += len(own) + 1
                if held >= BUFFER_TOKENS:
                    yield from packed()
                    keys, ids, held = [], [], 0
        if ids:
            yield from packed()

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(pieces, PIECE_SCHEMA)
