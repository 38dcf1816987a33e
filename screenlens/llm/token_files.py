"""Store a corpus as entropy-coded token ids in binary files with independently decodable blocks.

A complete output folder contains:

- ``frequencies.bin``: the frequency table shared by all blocks, computed over every token in the corpus;
- ``shard-NNNNNN.rans``: blocks of whole documents, in ascending ``doc_id`` order within and across files;
- ``checkpoints``: a Parquet table with each block's file, byte range, first and last ``doc_id`` and token offset.
  It is written last, and only the blocks it lists are part of the corpus.

Block layout (little-endian): the header, each document's id (i64), id validity flag (u8) and length (u32), the rANS
lane states (u64) and words (u32), and a CRC-32 of all preceding bytes. The header also stores the CRC-32 checksums
of the frequency table and the decoded ids.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from screenlens.llm.corpus import map_texts, slice_batches, select_texts
from screenlens.llm.ragged import to_binary_array, sizes_to_offsets, get_binary_buffers
from screenlens.llm.rans import FrequencyTable
from screenlens.llm.tokenizing import ENCODING_BYTES, TokenizerFile
from screenlens.sources.workspace import (
    Scratch,
    exists,
    folder_uri,
    make_folder,
    distribute_package,
)

_MAGIC = b"RNS1"
_HEADER = struct.Struct("<4s5I")
_CHECKSUM = struct.Struct("<I")
_BLOCK_SCHEMA = (
    "shard BIGINT, byte_offset BIGINT, n_bytes BIGINT, first_doc_id BIGINT, last_doc_id BIGINT, start BIGINT, "
    "n_tokens BIGINT"
)
_BLOCKS_PER_TASK = 16
_FAST_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: TokenizerFile,
    shard_tokens: int = 1 << 25,
    block_tokens: int = 1 << 21,
) -> None:
    """Tokenize each ``text`` once and write the ids to ``folder``, which must not already contain a complete corpus.

    The folder must be accessible through ``pyarrow.fs`` on every executor. Shards are renamed to their final path only
    when complete, and a retried task rewrites the same documents, so the write tolerates executor loss.

    A null or empty text is stored as just the end id, and a text longer than ``block_tokens`` gets its own block.
    All rows are stored: null ids sort first, and rows with the same id are ordered by their token bytes.
    Empty input produces a corpus with no shards. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    vocab_size = tokenizer.n_ids()
    if exists(spark, f"{folder}/checkpoints"):
        raise FileExistsError(f"{folder} already holds token files.")
    make_folder(spark, folder)
    uri = folder_uri(spark, folder)
    id_type = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")

    def tokenize_batch(batch: pa.RecordBatch) -> list:
        ids, offsets = tokenizer.encode(batch["text"])
        return [batch["doc_id"], to_binary_array(ids.astype(id_type), offsets)]

    with Scratch(spark) as scratch:
        tokens_df = map_texts(
            select_texts(docs),
            tokenize_batch,
            "doc_id BIGINT, ids BINARY",
            slice_bytes=ENCODING_BYTES,
        )
        tokens_df = scratch.save(tokens_df, **_FAST_COMPRESSION_OPTIONS)
        counts = _count_ids(tokens_df, id_type, vocab_size)
        table = FrequencyTable.from_counts(counts)
        filesystem, path = FileSystem.from_uri(uri)
        with filesystem.open_output_stream(f"{path}/frequencies.bin") as file:
            file.write(table.to_bytes())

        n_tokens = int(counts.sum())
        n_cores = spark.sparkContext.defaultParallelism
        n_shards = max(
            n_tokens // shard_tokens + 1, min(n_cores, n_tokens // block_tokens)
        )
        sorted_df = tokens_df.repartitionByRange(
            n_shards, "doc_id"
        ).sortWithinPartitions("doc_id", "ids")
        write_partition = partial(
            _write_shard,
            folder=uri,
            table=table,
            id_type=id_type,
            block_tokens=block_tokens,
        )
        blocks_df = scratch.save(sorted_df.mapInArrow(write_partition, _BLOCK_SCHEMA))
        _add_shard_offsets(blocks_df).write.parquet(f"{folder}/checkpoints")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode blocks in parallel into one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian unsigned 32-bit integers.
    A checksum mismatch in any block fails the read.
    """
    distribute_package(spark)
    blocks_df = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/checkpoints")
    n_tasks = max(
        blocks_df.count() // _BLOCKS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    read_partition = partial(_read_blocks, folder=folder_uri(spark, folder))
    return blocks_df.repartitionByRange(n_tasks, "start").mapInArrow(
        read_partition, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )


def encode_block(
    table: FrequencyTable, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray
) -> bytes:
    """Serialize documents into a block, given their lengths and concatenated token ids."""
    states, words = table.encode(ids)
    header = _HEADER.pack(
        _MAGIC,
        table.checksum,
        zlib.crc32(ids.astype("<u4")),
        len(lengths),
        len(states),
        len(words),
    )
    sections = (
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_valid().to_numpy(zero_copy_only=False),
        lengths.astype("<u4"),
        states.astype("<u8"),
        words.astype("<u4"),
    )
    body = b"".join([header, *(section.tobytes() for section in sections)])
    return body + _CHECKSUM.pack(zlib.crc32(body))


def decode_block(
    table: FrequencyTable, block: bytes
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Deserialize a block from ``encode_block``. Raises ``ValueError`` on corruption or a frequency table mismatch."""
    body = block[: -_CHECKSUM.size]
    if not body.startswith(_MAGIC) or not block.endswith(
        _CHECKSUM.pack(zlib.crc32(body))
    ):
        raise ValueError("The block's bytes do not match their checksum.")
    _, table_checksum, ids_checksum, n_docs, n_lanes, n_words = _HEADER.unpack_from(
        body
    )
    if table_checksum != table.checksum:
        raise ValueError("The block was written with another frequency table.")
    sections, offset = [], _HEADER.size
    for dtype, count in (
        ("<i8", n_docs),
        ("?", n_docs),
        ("<u4", n_docs),
        ("<u8", n_lanes),
        ("<u4", n_words),
    ):
        sections.append(np.frombuffer(body, dtype, count, offset).copy())
        offset += sections[-1].nbytes
    doc_ids, has_id, lengths, states, words = sections
    ids = table.decode(states, words, int(lengths.sum())).astype("<u4")
    if zlib.crc32(ids) != ids_checksum:
        raise ValueError("The decoded ids do not match their checksum.")
    return pa.array(doc_ids, mask=~has_id), lengths.astype(np.int64), ids


def _count_ids(tokens_df: DataFrame, id_type: np.dtype, vocab_size: int) -> np.ndarray:
    """Count occurrences of each token id. Partitions are pre-aggregated, and the driver collects one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids", 1 << 22):
            counts += np.bincount(
                get_binary_buffers(batch["ids"])[0].view(id_type), minlength=vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        tokens_df.select("ids")
        .mapInArrow(count_partition, "id BIGINT, n BIGINT")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    table: FrequencyTable,
    id_type: np.dtype,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Write a sorted partition as one shard and yield its block metadata, with ``start`` relative to the shard."""
    chunks = slice_batches(batches, "ids", block_tokens * id_type.itemsize)
    if (first_chunk := next(chunks, None)) is None:
        return
    filesystem, path = FileSystem.from_uri(folder)
    shard_id = TaskContext.get().partitionId()
    temp_path = f"{path}/_attempt-{uuid.uuid4().hex}"
    block_metadata, start = [], 0
    with filesystem.open_output_stream(temp_path) as file:
        for chunk in chain([first_chunk], chunks):
            data, offsets = get_binary_buffers(chunk["ids"])
            doc_ids, ids = chunk["doc_id"], data.view(id_type)
            block = encode_block(
                table, doc_ids, np.diff(offsets) // id_type.itemsize, ids
            )
            block_metadata.append(
                (
                    shard_id,
                    file.tell(),
                    len(block),
                    doc_ids[0].as_py(),
                    doc_ids[-1].as_py(),
                    start,
                    len(ids),
                )
            )
            file.write(block)
            start += len(ids)
    filesystem.move(temp_path, _shard_path(path, shard_id))
    column_names = [column.split()[0] for column in _BLOCK_SCHEMA.split(",")]
    yield pa.record_batch(
        [pa.array(column, pa.int64()) for column in zip(*block_metadata)],
        names=column_names,
    )


def _add_shard_offsets(blocks_df: DataFrame) -> DataFrame:
    """Convert ``start`` to a global token offset. The unpartitioned window holds only one row per shard."""
    sizes_df = blocks_df.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    offsets_df = sizes_df.select(
        "shard",
        (F.sum("size").over(Window.orderBy("shard")) - col("size")).alias("before"),
    )
    return (
        blocks_df.join(offsets_df, "shard")
        .withColumn("start", col("start") + col("before"))
        .drop("before")
    )


def _read_blocks(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    filesystem, path = FileSystem.from_uri(folder)
    with filesystem.open_input_stream(f"{path}/frequencies.bin") as file:
        table = FrequencyTable.from_bytes(file.read())
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_file(_shard_path(path, block["shard"])) as file:
            doc_ids, lengths, ids = decode_block(
                table, file.read_at(block["n_bytes"], block["byte_offset"])
            )
        offsets = sizes_to_offsets(lengths)
        columns = [
            doc_ids,
            block["start"] + offsets[:-1],
            lengths,
            to_binary_array(ids, offsets).cast(pa.binary()),
        ]
        yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])


def _shard_path(folder: str, shard_id: int) -> str:
    return f"{folder}/shard-{shard_id:06d}.rans"
