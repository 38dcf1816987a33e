"""Merge conversations into prefix trees so that a model processes shared leading turns only once.

Each tree is one training sequence. Its nodes are turns, with tokens laid out contiguously in depth-first order. A
token attends to earlier tokens in its own node and to the node's ``ancestors`` intervals, and its position id is its
offset along the path from the root. Each conversation therefore has exactly the same context as it would unmerged.

Sorting conversations by their turn hashes gives depth-first order: a conversation's longest common prefix with any
earlier one is shared with its immediate predecessor. A task therefore only holds one tree in memory at a time.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    floor,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from screenlens.llm.chat_template import ChatTemplate
from screenlens.llm.corpus import SLICE_BYTES, sanitize_text
from screenlens.llm.ragged import sizes_to_offsets, iter_chunk_ranges
from screenlens.llm.records import map_records
from screenlens.llm.tokenizing import TokenizerFile
from screenlens.operators.groups import build_hot_key_predicate
from screenlens.operators.joins import skew_safe_join
from screenlens.operators.membership import possibly_in, surely_not_in
from screenlens.operators.ordering import number_rows
from screenlens.sources.tables import write_table
from screenlens.sources.workspace import new_scratch_folder

SEGMENT_KEY = ["conv_id", "block", "part"]

TREE_SCHEMA = """
    tree_id STRING, token_ids ARRAY<INT>, position_ids ARRAY<INT>, loss_mask ARRAY<BOOLEAN>,
    nodes ARRAY<STRUCT<start: INT, end: INT, subtree_end: INT, parent: INT, n_conversations: INT,
                       ancestors: ARRAY<STRUCT<start: INT, end: INT>>>>,
    members ARRAY<STRUCT<conv_id: BIGINT, block: BIGINT, part: BIGINT, last_node: INT>>
"""

# Estimated template marker overhead per turn, in addition to its role and text.
_MARKER_BYTES = 20

_Turn = tuple[str, str]


@dataclass(frozen=True)
class TreeLimits:
    """Limits on sequence length and task memory. None of them drops data.

    A tree that would exceed ``max_tokens`` or ``max_members`` continues in a new tree, which duplicates only the path
    from the root; a single conversation is not split for exceeding ``max_tokens``. A first turn shared by roughly
    ``shared_widely`` or more conversations is a hot key: those conversations are partitioned by their later turns, and
    each task builds its own trees.

    Oversized conversations are split at turn boundaries into segments, each starting a new context: one ``block`` per
    ``turns_per_block`` turns, distributed across tasks, and within each block one ``part`` per ``part_bytes``.
    """

    max_tokens: int = 1 << 16
    max_members: int = 1 << 16
    shared_widely: int = 256
    turns_per_block: int = 1 << 16
    part_bytes: int = 1 << 20


def build_chat_trees(
    conversations: DataFrame,
    tokenizer: TokenizerFile,
    template: ChatTemplate = ChatTemplate(),
    limits: TreeLimits = TreeLimits(),
) -> DataFrame:
    """Build one ``TREE_SCHEMA`` row per prefix tree from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Intervals are half-open index ranges into ``token_ids``. The tokens from a node's ``start`` to its ``subtree_end``
    attend to that node. ``loss_mask`` marks the text of the learned roles; weighting each node's loss by its
    ``n_conversations`` reproduces the unmerged loss. ``members`` records the last node of each conversation.

    Rows are ordered by ``turn`` with nulls first, breaking ties by role and text. Only the order matters, so ``turn``
    may hold timestamps. Duplicate rows are separate turns. A null role or text is treated as empty, rows with a null id
    form one conversation, and other columns are ignored. Texts are never split, and empty input produces no trees.
    """
    turns = conversations.select(
        *(col(name).cast("long") for name in ("conv_id", "turn")),
        *(sanitize_text(name).alias(name) for name in ("role", "text")),
    )
    segments = _build_segments(
        _assign_blocks(turns, limits.turns_per_block), limits.part_bytes
    )
    roots = turns.select(xxhash64("role", "text").alias("root"))

    # A conversation with a unique first turn forms its own tree, so it can skip the second shuffle.
    duplicate_roots = roots.groupBy("root").count().filter("count > 1")
    unshared, maybe_shared = (
        filter_fn(segments, duplicate_roots, ["root"])
        for filter_fn in (surely_not_in, possibly_in)
    )
    is_hot = build_hot_key_predicate(roots, ["root"], limits.shared_widely)
    partitioned = maybe_shared.repartitionByRange(
        "root", expr(f"if({is_hot}, struct(path, {', '.join(SEGMENT_KEY)}), NULL)")
    )

    def build_tree_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, int]]:
        for tree in _build_trees(
            _tokenize_segments(batches, tokenizer, template), limits
        ):
            yield tree.record(), 9 * tree.n_tokens + 32 * len(tree.members)

    ordered = unshared.union(
        partitioned.sortWithinPartitions("root", "path", *SEGMENT_KEY)
    )
    return map_records(ordered.drop("root", "path"), build_tree_records, TREE_SCHEMA)


def _assign_blocks(turns: DataFrame, turns_per_block: int) -> DataFrame:
    """Add a ``block`` column based on each turn's position in its conversation.

    A count over just the ids finds the conversations that span multiple blocks. Only their turns get row numbers,
    using a range sort that distributes even identical rows across tasks.
    """
    sizes = turns.groupBy("conv_id").count().filter(col("count") > turns_per_block)
    oversized_ids = write_table(
        sizes.select("conv_id"),
        new_scratch_folder(turns.sparkSession, "endless-conversations"),
    )
    single_block = turns.withColumn("block", lit(0).cast("long"))
    if oversized_ids.isEmpty():
        return single_block
    oversized_turns = skew_safe_join(
        turns.withColumn("lane", spark_partition_id()),
        oversized_ids,
        ["conv_id"],
        "left_semi",
    )
    numbered = number_rows(
        oversized_turns, ["conv_id", "turn", "role", "text", "lane"], "place"
    )
    first_positions = numbered.groupBy("conv_id").agg(
        F.min("place").alias("first_place")
    )
    block_expr = f"(place - first_place) DIV {turns_per_block} AS block"
    multi_block = skew_safe_join(numbered, first_positions, ["conv_id"]).selectExpr(
        *turns.columns, block_expr
    )
    return skew_safe_join(
        single_block, oversized_ids, ["conv_id"], "left_anti"
    ).unionByName(multi_block)


def _build_segments(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Return one row per segment: sorted ``turns``, ``n_bytes``, turn hashes as ``path`` and the first as ``root``."""
    sized = turns.selectExpr(
        "*", f"octet_length(role) + octet_length(text) + {_MARKER_BYTES}L AS n_bytes"
    )
    window = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    byte_offset = F.sum("n_bytes").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("n_bytes")
    with_part = sized.withColumn("part", floor(byte_offset / part_bytes))
    segments = with_part.groupBy(*SEGMENT_KEY).agg(
        sort_array(collect_list(struct("turn", "role", "text"))).alias("turns"),
        F.sum("n_bytes").alias("n_bytes"),
    )
    hashed = segments.withColumn(
        "path", transform("turns", lambda turn: xxhash64(turn.role, turn.text))
    )
    return hashed.withColumn("root", col("path")[0])


class _Tokens(NamedTuple):
    ids: np.ndarray
    learned: slice


class _Segment(NamedTuple):
    key: tuple[int | None, int, int]
    turns: list[_Turn]
    tokens: list[_Tokens]


def _tokenize_segments(
    batches: Iterable[pa.RecordBatch], tokenizer: TokenizerFile, template: ChatTemplate
) -> Iterator[_Segment]:
    """Tokenize segments, encoding markers and text separately so the loss mask aligns with token boundaries."""
    for batch in batches:
        for start_row, end_row in iter_chunk_ranges(
            sizes_to_offsets(batch["n_bytes"].to_numpy()), SLICE_BYTES
        ):
            rows = batch.slice(start_row, end_row - start_row).to_pylist()
            turns_by_row = [
                [(turn["role"], turn["text"]) for turn in row["turns"]] for row in rows
            ]
            tokens = dict.fromkeys(turn for turns in turns_by_row for turn in turns)
            ids, offsets = tokenizer.encode(
                pa.array([part for turn in tokens for part in template.parts(*turn)])
            )
            ids = np.delete(ids, offsets[1:] - 1).view(np.int32)
            offsets = (offsets - np.arange(len(offsets))).tolist()
            for i, turn in enumerate(tokens):
                start, text_start, text_end, end = offsets[3 * i : 3 * i + 4]
                loss_span = (
                    slice(text_start - start, text_end - start)
                    if turn[0] in template.learned_roles
                    else slice(0)
                )
                tokens[turn] = _Tokens(ids[start:end], loss_span)
            for row, turns in zip(rows, turns_by_row):
                yield _Segment(
                    tuple(row[name] for name in SEGMENT_KEY),
                    turns,
                    [tokens[turn] for turn in turns],
                )


@dataclass
class _Node:
    number: int
    turn: _Turn
    tokens: _Tokens
    start: int
    parent: int | None
    ancestors: list[tuple[int, int]]
    subtree_end: int = 0
    n_conversations: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.tokens.ids)

    def seen_by_children(self) -> list[tuple[int, int]]:
        """Return the intervals of this node and its ancestors, merging a first child with its adjacent parent."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        return [*self.ancestors, (self.start, self.end)]


@dataclass
class _Tree:
    nodes: list[_Node] = field(default_factory=list)
    members: list[tuple] = field(default_factory=list)
    last_path: list[_Node] = field(default_factory=list)

    @property
    def n_tokens(self) -> int:
        return self.nodes[-1].end if self.nodes else 0

    def n_shared(self, segment: _Segment) -> int:
        """Return the number of leading turns the segment shares with the most recently added segment."""
        return sum(
            takewhile(
                bool,
                (
                    node.turn == turn
                    for node, turn in zip(self.last_path, segment.turns)
                ),
            )
        )

    def add(self, segment: _Segment, n_shared: int) -> None:
        path = self.last_path = self.last_path[:n_shared]
        for turn, (ids, loss_span) in zip(
            segment.turns[n_shared:], segment.tokens[n_shared:]
        ):
            ancestry = (
                (path[-1].number, path[-1].seen_by_children()) if path else (None, [])
            )
            # Copy the ids, since a view would keep the whole batch slice's token array in memory.
            path.append(
                _Node(
                    len(self.nodes),
                    turn,
                    _Tokens(ids.copy(), loss_span),
                    self.n_tokens,
                    *ancestry,
                )
            )
            self.nodes.append(path[-1])
        for node in path:
            node.subtree_end = self.n_tokens
            node.n_conversations += 1
        self.members.append((*segment.key, path[-1].number))

    def record(self) -> dict:
        positions = np.arange(self.n_tokens, dtype=np.int32)
        mask = np.zeros(self.n_tokens, bool)
        for node in self.nodes:
            positions[node.start : node.end] += (
                sum(end - start for start, end in node.ancestors) - node.start
            )
            mask[node.start : node.end][node.tokens.learned] = True
        return {
            "tree_id": ":".join(map(str, self.members[0][:-1])),
            "token_ids": np.concatenate([node.tokens.ids for node in self.nodes]),
            "position_ids": positions,
            "loss_mask": mask,
            "nodes": [
                (
                    n.start,
                    n.end,
                    n.subtree_end,
                    n.parent,
                    n.n_conversations,
                    n.ancestors,
                )
                for n in self.nodes
            ],
            "members": self.members,
        }


def _build_trees(segments: Iterable[_Segment], limits: TreeLimits) -> Iterator[_Tree]:
    tree = _Tree()
    for segment in segments:
        n_shared = tree.n_shared(segment)
        n_new = sum(len(tokens.ids) for tokens in segment.tokens[n_shared:])
        is_full = (
            len(tree.members) >= limits.max_members
            or n_new
            and tree.n_tokens + n_new > limits.max_tokens
        )
        if tree.members and (is_full or not n_shared):
            yield tree
            tree, n_shared = _Tree(), 0
        tree.add(segment, n_shared)
    if tree.members:
        yield tree
