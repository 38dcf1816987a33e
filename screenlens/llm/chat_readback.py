"""Reconstruct conversations from prefix trees using the model inputs: token ids, attention intervals and loss mask."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from screenlens.llm.chat_template import ChatTemplate
from screenlens.llm.chat_trees import SEGMENT_KEY, build_chat_trees
from screenlens.llm.records import map_records
from screenlens.llm.tokenizing import TokenizerFile
from screenlens.operators.joins import skew_safe_join
from screenlens.operators.membership import possibly_in
from screenlens.sources.tables import write_table

_SEGMENT_SCHEMA = """
    conv_id BIGINT, block BIGINT, part BIGINT, turns ARRAY<STRUCT<role: STRING, text: STRING>>, loss_text STRING,
    formatted_chars BIGINT
"""
_DIGEST_SCHEMA = """
    conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, formatted_chars BIGINT
"""
_DIGEST_BYTES = 200
_READ_COLUMNS = ["token_ids", "loss_mask", "nodes", "members"]

# Position ids form long ascending runs that compress very well, but only with dictionary encoding disabled.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary#position_ids.list.element": "false",
}


def read_segments(
    trees: DataFrame, tokenizer: TokenizerFile, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode each tree member into its ``turns``, unescaped ``loss_text`` and ``formatted_chars``.

    The tokenizer must round-trip text losslessly, as a byte-level tokenizer does.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, int]]:
        return (
            (segment, 2 * segment["formatted_chars"])
            for segment in _decode_segments(batches, tokenizer, template)
        )

    return map_records(trees.select(*_READ_COLUMNS), decode_batches, _SEGMENT_SCHEMA)


def compute_conversation_digests(
    trees: DataFrame, tokenizer: TokenizerFile, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests for each conversation in saved trees, to validate it against its source.

    ``turns_sha256`` covers each turn's role, newline, text and newline; ``loss_sha256`` covers the text selected by the
    loss mask. Only the text of multi-segment conversations is shuffled, and it is hashed incrementally.
    """

    def digest_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, int]]:
        return _iter_digests(_decode_segments(batches, tokenizer, template))

    def digest_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, int]]:
        return _iter_digests(
            row.as_py() for batch in batches for row in batch.to_struct_array()
        )

    members = trees.select("tree_id", inline("members"))
    multi_segment_ids = (
        members.filter("block > 0 OR part > 0").select("conv_id").distinct()
    )
    digests = map_records(trees.select(*_READ_COLUMNS), digest_trees, _DIGEST_SCHEMA)
    if multi_segment_ids.isEmpty():
        return digests
    candidate_trees = possibly_in(
        trees,
        skew_safe_join(members, multi_segment_ids, ["conv_id"], "left_semi"),
        ["tree_id"],
    )
    segments = skew_safe_join(
        read_segments(candidate_trees, tokenizer, template),
        multi_segment_ids,
        ["conv_id"],
        "left_semi",
    )
    sorted_segments = segments.repartition("conv_id").sortWithinPartitions(*SEGMENT_KEY)
    single_segment_digests = skew_safe_join(
        digests, multi_segment_ids, ["conv_id"], "left_anti"
    )
    return single_segment_digests.union(
        map_records(sorted_segments, digest_segments, _DIGEST_SCHEMA)
    )


def format_and_read_back(
    conversations: DataFrame, folder: str, tokenizer: TokenizerFile
) -> DataFrame:
    """Write the conversations to ``folder`` as prefix trees and return digests computed from the saved trees."""
    return compute_conversation_digests(
        write_table(
            build_chat_trees(conversations, tokenizer), folder, **_PARQUET_WRITE_OPTIONS
        ),
        tokenizer,
    )


def _decode_segments(
    batches: Iterable[pa.RecordBatch], tokenizer: TokenizerFile, template: ChatTemplate
) -> Iterator[dict]:
    """Yield a decoded segment for each tree member. Members that end at the same node are decoded only once."""

    def decode_path(
        token_ids: np.ndarray, loss_mask: np.ndarray, last_node: dict
    ) -> dict:
        spans = [
            slice(span["start"], span["end"])
            for span in (*last_node["ancestors"], last_node)
        ]
        token_ids, loss_mask = (
            np.concatenate([values[span] for span in spans])
            for values in (token_ids, loss_mask)
        )
        formatted = tokenizer.decode(token_ids)
        loss_text = tokenizer.decode(token_ids[loss_mask])
        turns = [
            {"role": role, "text": text} for role, text in template.parse(formatted)
        ]
        return {
            "turns": turns,
            "loss_text": template.unescape(loss_text),
            "formatted_chars": len(formatted),
        }

    for batch in batches:
        for token_ids, loss_mask, nodes, members in zip(*batch.columns):
            (
                token_ids,
                loss_mask,
            ) = token_ids.values.to_numpy(), loss_mask.values.to_numpy(
                zero_copy_only=False
            )
            for last_node, node_members in groupby(
                members.as_py(), itemgetter("last_node")
            ):
                decoded = decode_path(token_ids, loss_mask, nodes[last_node].as_py())
                yield from (member | decoded for member in node_members)


def _iter_digests(segments: Iterable[dict]) -> Iterator[tuple[dict, int]]:
    """Yield a digest record and its estimated size for each group of consecutive segments with the same ``conv_id``."""
    for conv_id, conv_segments in groupby(segments, itemgetter("conv_id")):
        turns_hash, loss_hash = sha256(), sha256()
        record = {
            "conv_id": conv_id,
            "n_turns": 0,
            "loss_chars": 0,
            "formatted_chars": 0,
        }
        for segment in conv_segments:
            turns_hash.update(
                "".join(
                    f"{turn['role']}\n{turn['text']}\n" for turn in segment["turns"]
                ).encode()
            )
            loss_hash.update(segment["loss_text"].encode())
            record["n_turns"] += len(segment["turns"])
            record["loss_chars"] += len(segment["loss_text"])
            record["formatted_chars"] += segment["formatted_chars"]
        yield record | {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }, _DIGEST_BYTES
