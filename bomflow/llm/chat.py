"""Chat training data as prefix trees.

A conversation is a path of turns. Conversations are sorted by their paths, so those that begin
alike are neighbours, and are merged into trees: a shared turn is a single node. A tree is written
depth first, each node's tokens once. A token's position id counts from the start of its own
conversation, and a node attends to the intervals of its ancestors and to itself, so one tree
trains as all its conversations would one by one.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``. A control string inside a role or
text gets a backslash after its first bracket, which reading takes away again. Only the texts of
assistant turns are under the loss mask.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomflow.llm.chunks import each_ids, library_encoder, token_bytes

# A tree is closed once so many characters were added to its first conversation, or as many as that
# one has if it is longer: the next tree repeats what they share, which so at most doubles the output.
TREE_CHARS = 200_000

# Counted for each conversation besides its own characters.
LEAF_CHARS = 50

_CONTROL = r"(?=\|\w+\|>|/?INST\]|/?s>|</?SYS>>)"
_ESCAPE = re.compile(r"([<\[])(\\*)" + _CONTROL)
_UNESCAPE = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.DOTALL)

TREE_SCHEMA = (
    "tree bigint, ids binary, positions binary, "
    "nodes array<struct<parent:int,start:int,end:int,loss_start:int,loss_end:int,attends:array<struct<start:int,end:int>>>>, "
    "conversations array<struct<conv_id:bigint,leaf:int>>"
)
_INTERVAL = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_NODE = pa.struct([(n, pa.int32()) for n in ("parent", "start", "end", "loss_start", "loss_end")] + [("attends", pa.list_(_INTERVAL))])
_TREE = pa.schema(
    [
        ("tree", pa.int64()),
        ("ids", pa.binary()),
        ("positions", pa.binary()),
        ("nodes", pa.list_(_NODE)),
        ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("leaf", pa.int32())]))),
    ]
)

# A turn: role and text.
Turn = tuple[str, str]


def escape(text: str) -> str:
    """``text`` without working control strings."""
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _UNESCAPE.sub(r"\1\2", text)


def tree_row(number: int, turns: list[Turn], parents: list[int], leaves: list[tuple[int, int]], tokenizer: str) -> dict:
    """One tree: its nodes' turns in depth-first order, their parents, and (conversation, last node) pairs."""
    pieces = [p for role, text in turns for p in (f"<|im_start|>{escape(role)}<|im_sep|>", escape(text), "<|im_end|>")]
    ids = list(each_ids(library_encoder(tokenizer), pa.array(pieces, pa.string())))
    ends = np.cumsum([len(x) for x in ids])
    nodes: list[dict] = []
    positions = []
    depth: list[int] = []
    for k, (role, _) in enumerate(turns):
        start, end, parent = int(ends[3 * k - 1]) if k else 0, int(ends[3 * k + 2]), parents[k]
        attends: list[dict] = []
        if parent >= 0:
            attends = [*nodes[parent]["attends"], {"start": nodes[parent]["start"], "end": nodes[parent]["end"]}]
            if len(attends) > 1 and attends[-2]["end"] == attends[-1]["start"]:
                attends[-2:] = [{"start": attends[-2]["start"], "end": attends[-1]["end"]}]
        loss = (int(ends[3 * k]), int(ends[3 * k + 1])) if role == "assistant" else (end, end)
        nodes.append({"parent": parent, "start": start, "end": end, "loss_start": loss[0], "loss_end": loss[1], "attends": attends})
        first = depth[parent] if parent >= 0 else 0
        depth.append(first + end - start)
        positions.append(np.arange(first, first + end - start, dtype="<i4"))
    return {
        "tree": number,
        "ids": np.concatenate(ids).tobytes(),
        "positions": np.concatenate(positions).tobytes(),
        "nodes": nodes,
        "conversations": [{"conv_id": c, "leaf": leaf} for c, leaf in leaves],
    }


def conversation_trees(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Trees (see TREE_SCHEMA) that hold every conversation of (conv_id, turn, role, text) rows once.

    Turns are ordered by ``turn``, then role and text; a repeated row is a turn of its own. Null
    roles and texts are ''; rows without a conv_id form a conversation of their own. A
    conversation is one training example and must fit into memory; a group of any size that
    begins alike does not have to. ``tokenizer`` is a byte-level file of the tokenizers library
    that every executor can open. Other columns are not read. An empty table gives no rows.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    whole = whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    ordered = whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        nodes: list[Turn] = []
        parents: list[int] = []
        leaves: list[tuple[int, int]] = []
        path: list[int] = []
        first = added = 0
        for batch in batches:
            for key, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if added >= max(TREE_CHARS, first):
                    yield pa.RecordBatch.from_pylist([tree_row(number, nodes, parents, leaves, tokenizer)], _TREE)
                    nodes, parents, leaves, path, added, number = [], [], [], [], 0, number + 1
                said = [(t["role"], t["text"]) for t in own]
                shared = 0
                while shared < min(len(path), len(said)) and nodes[path[shared]] == said[shared]:
                    shared += 1
                del path[shared:]
                for t in said[shared:]:
                    parents.append(path[-1] if path else -1)
                    path.append(len(nodes))
                    nodes.append(t)
                size = LEAF_CHARS + sum(len(role) + len(text) for role, text in said[shared:])
                if leaves:
                    added += size
                else:
                    first = size
                leaves.append((key, path[-1]))
        if leaves:
            yield pa.RecordBatch.from_pylist([tree_row(number, nodes, parents, leaves, tokenizer)], _TREE)

    return ordered.select("conv_id", "turns").mapInArrow(merge, TREE_SCHEMA)


def read_conversations(trees: DataFrame, tokenizer: str) -> DataFrame:
    """(conv_id, formatted, turns, loss_text) of every conversation, decoded from the trees' tokens.

    ``formatted`` is the text with its control strings; ``turns`` and ``loss_text`` (everything under
    the loss mask) are as they were before escaping.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(tokenizer)
        text = lambda ids: b"".join([tokens[i] for i in ids.tolist()]).decode("utf-8", "replace")
        schema = pa.schema(
            [
                ("conv_id", pa.int64()),
                ("formatted", pa.string()),
                ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                ("loss_text", pa.string()),
            ]
        )
        for batch in batches:
            for i in range(batch.num_rows):
                tree = batch.slice(i, 1).to_pylist()[0]
                ids, nodes = np.frombuffer(tree["ids"], "<u4"), tree["nodes"]
                written = [text(ids[n["start"] : n["end"]]) for n in nodes]
                learnt = [unescape(text(ids[n["loss_start"] : n["loss_end"]])) for n in nodes]
                rows = []
                for c in tree["conversations"]:
                    path, node = [], c["leaf"]
                    while node >= 0:
                        path.append(node)
                        node = nodes[node]["parent"]
                    path.reverse()
                    formatted = "".join([written[n] for n in path])
                    turns = [{"role": unescape(r), "text": unescape(t)} for r, t in _TURN.findall(formatted)]
                    rows.append({"conv_id": c["conv_id"], "formatted": formatted, "turns": turns, "loss_text": "".join([learnt[n] for n in path])})
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return trees.mapInArrow(
        read, "conv_id bigint, formatted string, turns array<struct<role:string,text:string>>, loss_text string"
    )
