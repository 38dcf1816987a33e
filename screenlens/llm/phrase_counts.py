"""Count frequent phrases exactly, without shuffling the text of rare phrases, which are the vast majority.

The first pass finds candidates by hash. Each text slice pre-aggregates its n-gram counts by hash partition, and each
partition merges them into one Misra-Gries summary. The summary's capacity exceeds the partition's total count divided
by the threshold, so no frequent n-gram is lost. The second pass materializes only the candidates and counts them by
their text. Hash collisions and Bloom filter false positives therefore add a little work but never change a count.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, make_valid_utf8

from screenlens.llm.corpus import SLICE_BYTES, map_texts, slice_batches, sanitize_text
from screenlens.llm.misra_gries import Summary
from screenlens.llm.ragged import (
    to_binary_array,
    get_binary_buffers,
    find_run_offsets,
    offsets_to_segment_ids,
)
from screenlens.llm.words import Words, chain, hash_strings
from screenlens.sources.workspace import Scratch

UNKNOWN_LANGUAGE = "und"

# Phrases never span these delimiters.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"

MAX_FILTER_BYTES = 128 << 20

# Number of hash partitions that each shuffle task merges sequentially.
_PARTITIONS_PER_TASK = 8

_CANDIDATES_PER_WORD = 4
_NORMALIZATION_TABLE = np.frombuffer(
    bytes(range(256))
    .lower()
    .translate(bytes.maketrans(SEGMENT_DELIMITERS, b"\n" * len(SEGMENT_DELIMITERS))),
    "u1",
)


def count_frequent_phrases(
    docs_df: DataFrame,
    min_count: int,
    max_words: int,
    max_filter_bytes: int = MAX_FILTER_BYTES,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Count all phrases of up to ``max_words`` words that occur at least ``min_count`` times in a language.

    Returns ``lang``, ``phrase`` and ``count``. ASCII letters are lowercased, texts are split into segments on
    ``SEGMENT_DELIMITERS``, and segments into words on spaces and tabs. Overlapping occurrences and duplicate rows are
    all counted. The empty phrase holds the total word count of its language. A null ``text`` is treated as empty and
    a null ``lang`` as ``und``. Other columns are ignored.

    Candidates are broadcast to the second pass as a Bloom filter with two bytes per candidate, capped at
    ``max_filter_bytes``. Past that cap, more rare phrases reach the exact count as false positives.
    """
    lang_col = coalesce(
        make_valid_utf8(col("lang").cast("string")), lit(UNKNOWN_LANGUAGE)
    )
    texts_df = docs_df.select(lang_col.alias("lang"), sanitize_text().alias("text"))
    n_partitions = _PARTITIONS_PER_TASK * int(
        docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    candidates_df = _find_candidate_keys(
        texts_df, min_count, max_words, n_partitions, slice_bytes
    )
    broadcast_filter = docs_df.sparkSession.sparkContext.broadcast(
        _Filter.of(candidates_df, n_partitions, max_filter_bytes)
    )

    def count_candidates(batch: pa.RecordBatch) -> list[pa.Array]:
        counts_by_length = _TokenizedSlice(batch).counts(
            max_words, broadcast_filter.value
        )
        return [pa.concat_arrays(column) for column in zip(*counts_by_length)]

    partial_counts_df = map_texts(
        texts_df,
        count_candidates,
        "lang STRING, phrase STRING, count BIGINT",
        slice_bytes=slice_bytes,
    )
    return (
        partial_counts_df.groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_count)
    )


def _find_candidate_keys(
    texts_df: DataFrame,
    min_count: int,
    max_words: int,
    n_partitions: int,
    slice_bytes: int,
) -> DataFrame:
    """Return one row per hash ``partition`` with the packed 32-bit ``keys`` of the n-grams that may be frequent."""
    count_dtype = np.min_scalar_type(min_count)

    def pre_aggregate(batch: pa.RecordBatch) -> list:
        hashes = [
            hashes[in_segment]
            for hashes, in_segment in _TokenizedSlice(batch).ngrams(max_words)
        ]
        partitioned_keys = np.sort(
            _to_partitioned_keys(np.concatenate(hashes), n_partitions)
        )
        run_offsets = find_run_offsets(partitioned_keys)
        # Cap counts at the threshold: any excess cannot change the result and only inflates the partition's total.
        partitioned_keys = partitioned_keys[run_offsets[:-1]]
        counts = np.minimum(np.diff(run_offsets), min_count)
        offsets = find_run_offsets(partitioned_keys >> 32)
        partitions = (partitioned_keys[offsets[:-1]] >> 32).view(np.int64)
        total_counts = np.add.reduceat(counts, offsets[:-1])
        keys = partitioned_keys.astype(np.uint32)
        counts = counts.astype(count_dtype)
        return [
            partitions,
            total_counts,
            to_binary_array(keys, offsets),
            to_binary_array(counts, offsets),
        ]

    def merge_summaries(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partition, total_count = (scalar.as_py() for scalar in group_key)
        summary = Summary.guaranteeing(min_count, total_count)
        for batch in slice_batches(batches, "keys", 32 * summary.capacity):
            summary.merge(
                get_binary_buffers(batch["keys"])[0].view(np.uint32),
                get_binary_buffers(batch["counts"])[0].view(count_dtype),
            )
        yield pa.record_batch(
            {
                "partition": [partition],
                "keys": [summary.possibly_reaching(min_count).tobytes()],
            }
        )

    schema = "partition BIGINT, mass BIGINT, keys BINARY, counts BINARY"
    summaries_df = map_texts(texts_df, pre_aggregate, schema, slice_bytes=slice_bytes)
    with_totals_df = summaries_df.withColumn(
        "mass", F.sum("mass").over(Window.partitionBy("partition"))
    )
    return with_totals_df.groupBy("partition", "mass").applyInArrow(
        merge_summaries, "partition BIGINT, keys BINARY"
    )


@dataclass(frozen=True)
class _Filter:
    """A blocked Bloom filter with one row of 64-bit ``words`` per hash partition. A key sets five bits of one word."""

    words: np.ndarray

    @classmethod
    def of(
        cls, candidates_df: DataFrame, n_partitions: int, max_bytes: int
    ) -> "_Filter":
        """Build the filter rows on the executors, so the driver collects only the finished filter."""

        def build_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for partition, keys in zip(
                    batch["partition"].to_pylist(), batch["keys"]
                ):
                    keys = np.frombuffer(keys.as_buffer(), np.uint32)
                    row = np.zeros(width, np.uint64)
                    np.bitwise_or.at(row, keys % width, cls._bits(keys))
                    yield pa.record_batch(
                        {"partition": [partition], "row": [row.tobytes()]}
                    )

        with Scratch(candidates_df.sparkSession) as scratch:
            materialized_df, metrics = scratch.save_measured(
                candidates_df, n_keys=expr("ifnull(sum(length(keys)), 0) DIV 4")
            )
            width = max(
                min(metrics["n_keys"] // _CANDIDATES_PER_WORD, max_bytes // 8)
                // n_partitions,
                1,
            )
            words = np.zeros((n_partitions, width), np.uint64)
            for partition, row in materialized_df.mapInArrow(
                build_rows, "partition BIGINT, row BINARY"
            ).collect():
                words[partition] = np.frombuffer(row, np.uint64)
        return cls(words)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        n_partitions, width = self.words.shape
        keys = hashes.astype(np.uint32)
        return (
            self._bits(keys)
            & ~self.words[
                _to_partitioned_keys(hashes, n_partitions) >> 32, keys % width
            ]
            == 0
        )

    @staticmethod
    def _bits(keys: np.ndarray) -> np.ndarray:
        hashes = chain(keys.astype(np.uint64), np.uint64(0))
        return np.bitwise_or.reduce(
            [1 << (hashes >> shift & 63) for shift in range(34, 64, 6)]
        )


class _TokenizedSlice:
    """A tokenized batch of texts that tracks each word's language and the number of words remaining in its segment."""

    def __init__(self, batch: pa.RecordBatch):
        data, text_offsets = get_binary_buffers(batch["text"])
        data = _NORMALIZATION_TABLE[data]
        segment_offsets = np.sort(
            np.concatenate([text_offsets, np.flatnonzero(data == ord("\n"))])
        )
        self._words = Words.split(
            to_binary_array(data, segment_offsets).view(pa.large_string())
        )
        segment_ids = offsets_to_segment_ids(self._words.bounds)
        self._n_left = self._words.bounds[1:][segment_ids] - np.arange(len(segment_ids))
        languages = batch["lang"].cast(pa.large_string()).dictionary_encode()
        text_indices = (
            np.searchsorted(text_offsets, segment_offsets[:-1], side="right")[
                segment_ids
            ]
            - 1
        )
        self._languages = languages.dictionary
        self._language_of = languages.indices.to_numpy()[text_indices]

    def ngrams(self, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n from 1, yield language-seeded n-gram hashes by start word and a mask of those within a segment."""
        hashes = hash_strings(self._languages)[self._language_of]
        word_hashes = self._words.hashes()
        for word_offset in range(max_words):
            hashes = chain(hashes, np.roll(word_hashes, -word_offset))
            yield hashes, self._n_left > word_offset

    def counts(
        self, max_words: int, bloom_filter: _Filter
    ) -> Iterator[tuple[pa.Array, pa.Array, pa.Array]]:
        """For each n from 0, yield the languages, phrases and counts of the candidate n-grams.

        An n-gram is identified by its prefix ID and the code of its last word. It is checked against the filter only
        if both its prefix and suffix passed, as they must for a frequent n-gram (Apriori pruning).
        """
        vocabulary = self._words.vocabulary
        codes = self._words.codes
        positions = np.arange(len(codes))
        ngram_ids = self._language_of
        languages = self._languages
        phrases = pa.repeat(_string_scalar(""), len(self._languages))
        yield languages, phrases, pa.array(
            np.bincount(ngram_ids, minlength=len(languages))
        )
        for word_offset, (hashes, in_segment) in enumerate(self.ngrams(max_words)):
            is_eligible = in_segment[positions] & (
                np.diff(positions, append=-1) == 1 if word_offset else True
            )
            eligible_indices = np.flatnonzero(is_eligible)
            candidate_indices = eligible_indices[
                bloom_filter.passes(hashes[positions[eligible_indices]])
            ]
            positions = positions[candidate_indices]
            encoded = pa.array(
                ngram_ids[candidate_indices].astype(np.int64) << 32
                | codes[positions + word_offset]
            ).dictionary_encode()
            ngram_ids, (
                prefix_ids,
                last_word_codes,
            ) = encoded.indices.to_numpy(), divmod(
                encoded.dictionary.to_numpy(), 1 << 32
            )
            parts = (
                phrases.take(prefix_ids),
                vocabulary.take(last_word_codes),
                _string_scalar(" " if word_offset else ""),
            )
            languages = languages.take(prefix_ids)
            phrases = pc.binary_join_element_wise(*parts)
            yield languages, phrases, pa.array(np.bincount(ngram_ids))


def _to_partitioned_keys(hashes: np.ndarray, n_partitions: int) -> np.ndarray:
    """Replace the upper 32 bits of each hash with its partition ID. The lower 32 bits are the key."""
    return (hashes >> 32) * n_partitions >> 32 << 32 | hashes & 0xFFFFFFFF


def _string_scalar(value: str) -> pa.Scalar:
    return pa.scalar(value, pa.large_string())
