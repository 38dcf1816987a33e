"""Stupid-backoff scores from n-gram counts (Brants et al., "Large language models in machine translation", 2007).

The plan is relational: documents are exploded into n-grams, the n-grams are aggregated into a hash-partitioned count
table, the two are joined within each partition, and the scores are summed per document.

An n-gram's key is a 64-bit hash that depends only on its words, so ``count_ngrams`` returns a plain table of keys and
counts that can be saved, merged with another by key, and reused on any cluster.

One row per n-gram would shuffle many times the corpus size. Instead, documents are distributed into blocks and each
block pre-aggregates its n-grams. Each shuffled row holds the sorted run of n-grams for one non-empty (block, partition)
pair. This also reduces skew from common words, which are sent to their partition only once per block.
Blocks and partitions are bounded in size, and each task processes those assigned to it one at a time.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, octet_length, try_divide

from screenlens.llm.corpus import SLICE_BYTES, slice_batches, select_texts
from screenlens.llm.ragged import (
    to_binary_array,
    sizes_to_offsets,
    get_binary_buffers,
    find_run_offsets,
    offsets_to_segment_ids,
    encode_varints,
    concat_ranges,
    segment_sum,
    decode_varints,
)
from screenlens.llm.words import Words, chain, replace_in_mixed_words
from screenlens.sources.workspace import distribute_package

BLOCK_BYTES = 8 << 20

# Key of the empty n-gram, whose count is the total number of words.
_EMPTY_NGRAM = np.zeros(1, np.uint64)

# Number of low bytes of each key stored verbatim in a run. The remaining high bytes are delta-encoded.
_LOW_BYTES = 5

_RUN_COLUMNS = "part INT, lows BINARY, steps BINARY, counts BINARY"
_SCORE_COLUMNS = "doc_id BIGINT, n_words BIGINT, n_backed_off BIGINT, n_unseen BIGINT, log_score DOUBLE"


def count_ngrams(
    docs: DataFrame, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the ``key`` and corpus-wide ``count`` of every n-gram of up to ``order`` words."""

    def aggregate_to_rows(runs: pa.Table) -> pa.Table:
        keys, counts = _totals(runs)
        return pa.table({"key": keys.view(np.int64), "count": counts})

    n_blocks = _get_num_blocks(docs, block_bytes)
    ngrams = _explode_ngrams(
        _distribute_into_blocks(docs, n_blocks),
        order,
        _get_num_partitions(docs, n_blocks),
    )
    return ngrams.applyInArrow(aggregate_to_rows, "key BIGINT, count BIGINT")


def score_with_backoff(
    docs: DataFrame,
    counts: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each row's ``text`` against a table from ``count_ngrams``, or against all other rows if none is given.

    Words are lowercased and stripped of punctuation. A word's score is the count of the longest known n-gram ending
    with it, divided by the count of that n-gram's context, times ``backoff`` for each context word dropped. A unigram
    scores ``(count + 1) / (total words + 1)``. When a corpus is scored against itself, each document's own n-grams
    are subtracted from the counts (leave-one-out); otherwise it would never back off.

    Returns ``doc_id``, ``n_words``, ``n_backed_off``, ``n_unseen``, ``log_score`` (the sum of natural logarithms) and
    ``perplexity``. A null text or one without words has ``log_score`` 0 and a null ``perplexity``. Long texts are
    not truncated. Duplicate rows count as separate documents and get equal scores, null ids stay null, empty input
    gives empty output, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    leave_one_out = counts is None
    n_blocks = _get_num_blocks(docs, block_bytes)
    n_partitions = _get_num_partitions(
        docs,
        n_blocks if leave_one_out else max(n_blocks, 4 * counts.count() // block_bytes),
    )
    blocks = _distribute_into_blocks(docs, n_blocks)
    ngrams = _explode_ngrams(blocks, order, n_partitions)
    table = (
        _build_corpus_count_table(ngrams)
        if leave_one_out
        else _partition_counts(counts, n_partitions)
    )
    joined_counts = ngrams.cogroup(_group_round_robin(table, "part")).applyInArrow(
        _join_counts, "block INT, part INT, counts BINARY"
    )

    def score(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        return _score_block(block, block_counts, order, backoff, leave_one_out)

    scored = blocks.cogroup(_group_round_robin(joined_counts, "block")).applyInArrow(
        score, _SCORE_COLUMNS
    )
    return scored.withColumn("perplexity", exp(-try_divide("log_score", "n_words")))


def _get_num_blocks(docs: DataFrame, block_bytes: int) -> int:
    n_bytes = select_texts(docs).select(F.sum(octet_length("text") + 8)).first()[0] or 0
    return max(
        n_bytes // block_bytes + 1, docs.sparkSession.sparkContext.defaultParallelism
    )


def _get_num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_num_partitions(docs: DataFrame, min_partitions: int) -> int:
    """Round ``min_partitions`` up to a multiple of the shuffle partition count, so every task gets the same number."""
    return -(
        -min_partitions // _get_num_shuffle_partitions(docs)
    ) * _get_num_shuffle_partitions(docs)


def _group_round_robin(df: DataFrame, id_col: str) -> GroupedData:
    """Group by a zero-based id column, assigning the groups to tasks round-robin."""
    return df.repartitionById(_get_num_shuffle_partitions(df), id_col).groupBy(id_col)


def _distribute_into_blocks(docs: DataFrame, n_blocks: int) -> GroupedData:
    """Compress the texts and hash the rows into blocks, salting with the input partition id and occurrence number.

    The salt spreads any number of duplicates, and a retried task assigns the same blocks regardless of row order.
    """

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences = Counter()
        compressor = zstandard.ZstdCompressor(level=1)
        partition_id = TaskContext.get().partitionId()

        def assign_block_id(row_hash: int) -> int:
            occurrences[row_hash] += 1
            return (
                xxhash.xxh3_64_intdigest(
                    f"{row_hash} {partition_id} {occurrences[row_hash]}".encode()
                )
                % n_blocks
            )

        for batch in slice_batches(batches, "text", SLICE_BYTES):
            compressed = pa.array(
                map(compressor.compress, batch["text"].to_pylist()), batch["text"].type
            )
            block_ids = pa.array(
                map(assign_block_id, batch["row"].to_pylist()), pa.int32()
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "packed": compressed, "block": block_ids}
            )

    distribute_package(docs.sparkSession)
    hashed_docs = select_texts(docs).selectExpr(
        "doc_id", "binary(text) AS text", "xxhash64(doc_id, text) AS row"
    )
    return _group_round_robin(
        hashed_docs.mapInArrow(
            assign_blocks, "doc_id BIGINT, packed BINARY, block INT"
        ),
        "block",
    )


def _explode_ngrams(blocks: GroupedData, order: int, n_partitions: int) -> GroupedData:
    """Count the n-grams within each block and emit one sorted run per block and partition."""

    def count_block_ngrams(block: pa.Table) -> pa.Table:
        words = _words(block)
        keys = np.sort(
            np.concatenate(
                [_EMPTY_NGRAM, *(keys for _, keys in _iter_ngrams(words, order))]
            )
        )
        key_offsets = find_run_offsets(keys)
        keys, counts = keys[key_offsets[:-1]], np.diff(key_offsets)
        counts[0] = len(words.codes)
        run_offsets = find_run_offsets(
            partition_ids := (keys >> 32) * n_partitions >> 32
        )
        id_columns = {
            "block": pa.repeat(block["block"][0], len(run_offsets) - 1),
            "part": partition_ids[run_offsets[:-1]].astype(np.int32),
        }
        return pa.table(id_columns | _pack_runs(keys, counts, run_offsets))

    return _group_round_robin(
        blocks.applyInArrow(count_block_ngrams, f"block INT, {_RUN_COLUMNS}"), "part"
    )


def _build_corpus_count_table(ngrams: GroupedData) -> DataFrame:
    """Sum counts across blocks into one run per partition. Singletons are dropped, as no other document has them."""

    def merge_runs(runs: pa.Table) -> pa.Table:
        keys, counts = _totals(runs)
        return _pack_single_run(runs["part"][:1], keys[counts > 1], counts[counts > 1])

    return ngrams.applyInArrow(merge_runs, _RUN_COLUMNS)


def _partition_counts(counts: DataFrame, n_partitions: int) -> DataFrame:
    """Partition a count table by key and pack each partition into one sorted run."""

    def pack_partition(rows: pa.Table) -> pa.Table:
        sort_indices = np.argsort(keys := rows["key"].to_numpy().view(np.uint64))
        return _pack_single_run(
            rows["part"][:1], keys[sort_indices], rows["count"].to_numpy()[sort_indices]
        )

    partition_expr = (
        f"int(shiftright(shiftrightunsigned(key, 32) * {n_partitions}, 32)) AS part"
    )
    return _group_round_robin(
        counts.selectExpr("key", "count", partition_expr), "part"
    ).applyInArrow(pack_partition, _RUN_COLUMNS)


def _totals(runs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, counts, _ = _unpack_runs(runs)
    sort_indices = np.argsort(keys, kind="stable")
    key_offsets = find_run_offsets(keys[sort_indices])
    return keys[sort_indices[key_offsets[:-1]]], segment_sum(
        counts[sort_indices], key_offsets
    )


def _pack_single_run(
    partition_id: pa.ChunkedArray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    run_offsets = np.unique([0, len(keys)])
    return pa.table(
        {"part": partition_id[: len(run_offsets) - 1]}
        | _pack_runs(keys, counts, run_offsets)
    )


def _join_counts(runs: pa.Table, table: pa.Table) -> pa.Table:
    """Look up the count of each key in each run, or 0 if missing. The output omits keys, as their order is known."""
    (lookup_keys, _, run_offsets), (keys, counts, _) = _unpack_runs(runs), _unpack_runs(
        table
    )
    keys = np.append(keys, ~np.uint64(0))
    counts = np.append(counts, 0)
    indices = np.searchsorted(keys, lookup_keys)
    joined_counts = _compress_runs(
        counts[indices] * (keys[indices] == lookup_keys), run_offsets
    )
    return pa.table(
        {"block": runs["block"], "part": runs["part"], "counts": joined_counts}
    )


def _score_block(
    block: pa.Table,
    block_counts: pa.Table,
    order: int,
    backoff: float,
    leave_one_out: bool,
) -> pa.Table:
    words = _words(block)
    key_counts = _decompress_runs(block_counts.sort_by("part")["counts"])[0]
    counts = _lookup_counts_by_position(words, key_counts, order, leave_one_out)
    scores = (counts[1] + 1) / (counts[0] + 1)
    matched_order = np.ones(len(words.codes), np.int64)
    for n in range(2, order + 1):
        matches = np.flatnonzero(counts[n])
        scores[matches] = counts[n, matches] / np.maximum(
            counts[n - 1, matches - 1], counts[n, matches]
        )
        matched_order[matches] = n
    backoff_steps = np.minimum(_get_word_positions(words) + 1, order) - matched_order
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": np.diff(words.bounds),
            "n_backed_off": segment_sum(np.sign(backoff_steps), words.bounds),
            "n_unseen": segment_sum(1 - np.sign(counts[1]), words.bounds),
            "log_score": segment_sum(
                np.log(scores) + backoff_steps * np.log(backoff), words.bounds
            ),
        }
    )


def _lookup_counts_by_position(
    words: Words, key_counts: np.ndarray, order: int, leave_one_out: bool
) -> np.ndarray:
    """Return a matrix where ``[n, i]`` is the count of the n-gram of length ``n`` ending at word ``i``.

    ``key_counts`` must be ordered by key.
    """
    n_words = len(words.codes)
    doc_indices = offsets_to_segment_ids(words.bounds)
    end_positions, keys = zip(*_iter_ngrams(words, order))
    flat_indices = np.concatenate(
        [n * n_words + positions for n, positions in enumerate(end_positions, 1)]
    )
    keys = np.concatenate([_EMPTY_NGRAM, *keys])
    sort_indices = _stable_argsort(keys)
    key_ids = offsets_to_segment_ids(find_run_offsets(keys[sort_indices]))[1:]
    flat_indices = flat_indices[sort_indices[1:] - 1]

    counts = np.zeros((order + 1, n_words), np.int64)
    counts[0], ngram_counts = key_counts[0], key_counts.view(np.int64)[key_ids]
    if leave_one_out:
        in_doc_counts = np.diff(
            find_run_offsets(
                key_ids, np.tile(doc_indices.astype(np.int32), order + 1)[flat_indices]
            )
        )
        ngram_counts -= np.repeat(in_doc_counts, in_doc_counts)
        counts[0] -= np.diff(words.bounds)[doc_indices]
    counts.ravel()[flat_indices] = ngram_counts
    return np.maximum(counts, 0, out=counts)


def _words(block: pa.Table) -> Words:
    texts = map(zstandard.ZstdDecompressor().decompress, block["packed"].to_pylist())
    words = Words.split(pa.array(texts, pa.large_binary()).view(pa.large_string()))
    return words.respelled(
        replace_in_mixed_words(pc.utf8_lower(words.vocabulary), {r"\pP+": ""})
    )


def _get_word_positions(words: Words) -> np.ndarray:
    return concat_ranges(0 * words.bounds[:-1], np.diff(words.bounds))


def _iter_ngrams(words: Words, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the end positions and keys of the n-grams of each length from 1 to ``order``."""
    hashes = unigrams = words.hashes()
    positions = _get_word_positions(words)
    for n in range(1, order + 1):
        end_positions = np.flatnonzero(positions >= n - 1)
        yield end_positions, hashes[end_positions]
        hashes = chain(np.roll(hashes, 1), unigrams)


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of hashes. Presorting their high bits packed with their indices does most of it."""
    index_bits = len(keys).bit_length()
    presort_indices = (
        np.sort(
            keys >> index_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
        ).view(np.int64)
        & (1 << index_bits) - 1
    )
    return presort_indices[np.argsort(keys[presort_indices], kind="stable")]


def _pack_runs(
    keys: np.ndarray, counts: np.ndarray, runs: np.ndarray
) -> dict[str, pa.Array]:
    """Encode runs of keys and counts. Most counts are 1, so each delta's lowest bit flags whether a count is stored."""
    high_bits = keys >> 8 * _LOW_BYTES
    has_explicit_count = counts != 1
    deltas = np.diff(high_bits, prepend=np.uint64(0))
    deltas[runs[:-1]] = high_bits[runs[:-1]]
    low_bytes = (
        keys.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)[:, :_LOW_BYTES]
    )
    return {
        "lows": to_binary_array(low_bytes.ravel(), runs * _LOW_BYTES).cast(pa.binary()),
        "steps": _compress_runs(deltas << 1 | has_explicit_count, runs),
        "counts": _compress_runs(
            counts[has_explicit_count], sizes_to_offsets(has_explicit_count)[runs]
        ),
    }


def _unpack_runs(packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode packed runs into keys, counts and run offsets."""
    deltas, run_offsets = _decompress_runs(packed["steps"])
    prefix_sums = np.cumulative_sum(deltas >> 1, include_initial=True)
    high_bits = prefix_sums[1:] - np.repeat(
        prefix_sums[run_offsets[:-1]], np.diff(run_offsets)
    )
    keys = (high_bits << 8 * _LOW_BYTES).astype("<u8", copy=False)
    low_bytes = get_binary_buffers(packed["lows"].combine_chunks())[0]
    keys.view(np.uint8).reshape(-1, 8)[:, :_LOW_BYTES] = low_bytes.reshape(
        -1, _LOW_BYTES
    )
    counts = np.ones(len(keys), np.int64)
    counts[deltas & 1 == 1] = _decompress_runs(packed["counts"])[0]
    return keys, counts, run_offsets


def _compress_runs(values: np.ndarray, runs: np.ndarray) -> pa.Array:
    """Entropy-code each run of mostly small integers as one binary value. The shuffle codec only compresses repeats."""
    varints = encode_varints(values, runs).to_pylist()
    return pa.array(
        map(zstandard.ZstdCompressor(level=1).compress, varints), pa.binary()
    )


def _decompress_runs(compressed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    varints = list(map(zstandard.ZstdDecompressor().decompress, compressed.to_pylist()))
    return decode_varints(pa.chunked_array([varints], pa.large_binary()))
