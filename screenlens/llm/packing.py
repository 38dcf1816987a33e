"""Pack documents into training sequences using shortest-pack-first histogram packing (SPFHP).

See Krell, Kosec, Perez and Fitzgibbon, "Efficient sequence packing without cross-contamination" (2021). The plan
depends only on the histogram of chunk lengths, so its size is bounded by the sequence length, not the corpus size.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    crc32,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from screenlens.llm.corpus import map_texts, select_texts
from screenlens.llm.ragged import (
    to_binary_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from screenlens.llm.tokenizing import ENCODING_BYTES, TokenizerFile
from screenlens.sources.tables import write_table
from screenlens.sources.workspace import new_scratch_folder

_PIECE_COLUMNS = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
)
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)

# Number of salt buckets used to rank chunks of the same length, so a very common length is not sorted in one task.
_N_LANES = 1024


class PackingPattern(NamedTuple):
    """A layout shared by ``n_sequences`` sequences: ``lengths[length]`` chunks of each length, longest first."""

    lengths: Counter
    n_sequences: int


def pack_documents(
    docs_df: DataFrame,
    tokenizer: TokenizerFile,
    max_length: int = 2048,
    slice_bytes: int = ENCODING_BYTES,
) -> DataFrame:
    """Split each document into chunks of at most ``max_length`` tokens and assign each a position in a sequence.

    Returns one row per chunk: ``doc_id``, ``start`` within the document, ``length``, the checksum ``ids_crc32``,
    ``doc_tokens``, a zero-based ``sequence_id``, ``offset`` within the sequence, and ``ids`` as little-endian uint32.
    A document is split only if it is longer than a sequence. The result does not depend on partitioning.
    Each task tokenizes ``slice_bytes`` of text at a time; smaller values use less memory but run slower.

    Null or empty text produces only the end-of-text token. Duplicate rows are packed once per occurrence, and null
    document IDs stay null. Chunks of equal length are ranked by a hash of their ID. Empty input gives empty output.
    Columns other than ``doc_id`` and ``text`` are ignored. The result reads its chunks from the shared scratch folder.
    """
    spark = docs_df.sparkSession
    split_batch = partial(
        _split_into_pieces, tokenizer=tokenizer, max_length=max_length
    )
    chunks_df = map_texts(
        select_texts(docs_df), split_batch, _PIECE_COLUMNS, slice_bytes=slice_bytes
    )
    chunks_df = write_table(
        chunks_df.withColumn("ids_crc32", crc32("ids")),
        new_scratch_folder(spark, "pieces"),
    )
    histogram = dict(chunks_df.groupBy("length").count().collect())
    slot_rows = np.array(
        list(_slots(plan_patterns(histogram, max_length))), np.int64
    ).reshape(-1, len(_SLOT_COLUMNS))
    slots_df = spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, slot_rows.T))))
    assigned_df = (
        _rank_pieces(chunks_df)
        .join(broadcast(slots_df), "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    return assigned_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        "ids",
    )


def assemble_sequences(
    chunks_df: DataFrame, pad_id: int, max_length: int = 2048
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its chunks' ``doc_ids`` and ``lengths``, and the padded ``ids``.

    Sequences are padded to ``max_length``, except those whose length is already a power of two.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences_df = chunks_df.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_length_expr = f"if(bit_count(n_tokens) = 1, 0, int({max_length} - n_tokens))"
    padding_expr = (
        f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {pad_length_expr}))"
    )
    return sequences_df.selectExpr(
        "sequence_id",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
        f"aggregate(pieces.ids, X'', (earlier, piece) -> earlier || piece) || {padding_expr} AS ids",
    )


def plan_patterns(
    histogram: Mapping[int, int], max_length: int
) -> list[PackingPattern]:
    """Assign chunks, longest first, to the currently shortest pack, opening a new pack when they do not fit.

    Identical packs are processed as a group. Each length splits or opens at most two groups, so there are at most
    ``2 * max_length`` patterns.
    """
    heap, tiebreaker = [], count()

    def push_pattern(pack_length: int, lengths: Counter, n_sequences: int) -> None:
        if pack_length and n_sequences:
            heapq.heappush(
                heap,
                (pack_length, next(tiebreaker), PackingPattern(lengths, n_sequences)),
            )

    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining and heap and heap[0][0] + length <= max_length:
            pack_length, _, (lengths, n_sequences) = heapq.heappop(heap)
            n_assigned = min(n_sequences, n_remaining)
            push_pattern(pack_length + length, lengths + Counter([length]), n_assigned)
            push_pattern(pack_length, lengths, n_sequences - n_assigned)
            n_remaining -= n_assigned
        per_sequence = max_length // length
        n_full_packs, remainder = divmod(n_remaining, per_sequence)
        push_pattern(
            length * per_sequence, Counter({length: per_sequence}), n_full_packs
        )
        push_pattern(length * remainder, Counter({length: remainder}), 1)
    return [pattern for *_, pattern in sorted(heap, reverse=True)]


def _slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and chunk length, mapping a range of ranks to target sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for lengths, n_sequences in patterns:
        offset = 0
        for length, per_sequence in lengths.items():
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * n_sequences
            yield length, first_rank, next_rank[
                length
            ], per_sequence, first_sequence, offset
            offset += length * per_sequence
        first_sequence += n_sequences


def _rank_pieces(chunks_df: DataFrame) -> DataFrame:
    """Add ``rank``, a contiguous zero-based index over the chunks of each length.

    The salt (``lane``) is the leading sort key, so short and long chunks are interleaved in the output. Parquet
    estimates page size from earlier rows: after a run of short rows it writes thousands of long ones to a single
    page, and its compressor retains that buffer.
    """
    salted_df = chunks_df.withColumn(
        "lane", pmod(xxhash64("doc_id", "start"), lit(_N_LANES))
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_offsets_df = (
        salted_df.groupBy("length", "lane")
        .count()
        .withColumn("before", running_count - col("count"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("lane", "length").orderBy("doc_id", "start", "ids_crc32")
    )
    return salted_df.join(bucket_offsets_df, ["lane", "length"]).withColumn(
        "rank", col("before") + rank_in_bucket - 1
    )


def _split_into_pieces(
    batch: pa.RecordBatch, tokenizer: TokenizerFile, max_length: int
) -> list:
    token_ids, doc_offsets = tokenizer.encode(batch["text"])
    doc_lengths = np.diff(doc_offsets)
    n_chunks = -(-doc_lengths // max_length)
    doc_indices = offsets_to_segment_ids(sizes_to_offsets(n_chunks))
    starts = concat_ranges(np.zeros_like(n_chunks), n_chunks) * max_length
    chunk_offsets = np.append(doc_offsets[doc_indices] + starts, len(token_ids))
    return [
        batch["doc_id"].take(doc_indices),
        starts,
        np.diff(chunk_offsets),
        doc_lengths[doc_indices],
        to_binary_array(token_ids, chunk_offsets),
    ]
