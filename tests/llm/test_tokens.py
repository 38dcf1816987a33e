"""Test tokenization, entropy coding, token files and packing using the tokenizers library and round trips."""

import os
import random
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer, pre_tokenizers

from screenlens.llm import jobs
from screenlens.llm.jobs import PACKING_TOKENIZER, STORAGE_TOKENIZER
from screenlens.llm.packing import assemble_sequences, pack_documents, plan_patterns
from screenlens.llm.rans import FrequencyTable
from screenlens.llm.token_files import (
    decode_block,
    encode_block,
    read_token_files,
    write_token_files,
)
from screenlens.llm.tokenizing import TokenizerFile
from tests.llm.documents import make_docs_df, edge_case_rows, prose
from tests.support.by_hand import group_by
from tests.support.compare import collect_rows

TEXT_FRAGMENTS = [
    *"aZéßµİΣ1.,'!-<|>_🎬漢",
    " ",
    " ",
    " ",
    "\n",
    "\n",
    "\t",
    "\r",
    "\xa0",
    "\x85",
    "\x1c",
    "\x7f",
    "\0",
    "'s",
    "'ll",
    "word",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\N{COMBINING ACUTE ACCENT}",
    "<|endoftext|>",
]


@cache
def library(file):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file.path))


def reference_token_ids(file, text):
    return [
        *library(file).encode(text or "", add_special_tokens=False).ids,
        file.end_id,
    ]


def unpack_token_ids(buffer):
    return np.frombuffer(buffer, "<u4").tolist()


def assert_encodes_like_the_library(file, n_texts):
    rng = random.Random(4)
    for _ in range(2):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14)))
            for _ in range(n_texts)
        ]
        ids, offsets = file.encode(pa.array(texts))
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
            reference_token_ids(file, text) for text in texts
        ]


class TestTokenizing:
    @pytest.mark.parametrize(
        "file", [STORAGE_TOKENIZER, PACKING_TOKENIZER], ids=lambda file: file.path
    )
    def test_per_word_encoding_matches_full_text_encoding(self, file):
        assert_encodes_like_the_library(file, 6000)

    def test_falls_back_to_full_text_when_per_word_encoding_is_unsupported(
        self, tmp_path
    ):
        tokenizer = Tokenizer.from_str(library(STORAGE_TOKENIZER).to_str())
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
        tokenizer.save(str(tmp_path / "altered.json"))
        assert_encodes_like_the_library(
            TokenizerFile(str(tmp_path / "altered.json"), 0), 200
        )


class TestCoder:
    @pytest.mark.parametrize("n_symbols", [0, 1, 1023, 1024, 1025, 50_001])
    def test_round_trips_with_encoded_size_near_entropy(self, n_symbols):
        symbols = np.random.default_rng(5).zipf(1.5, n_symbols) % 70_000
        counts = np.bincount(symbols, minlength=70_000)
        table = FrequencyTable.from_counts(counts)
        states, words = table.encode(symbols)
        assert np.array_equal(table.decode(states, words, n_symbols), symbols)
        assert (
            8 * words.nbytes
            <= 1.01 * -np.log2(counts[symbols] / max(n_symbols, 1)).sum()
        )

    @pytest.mark.parametrize("counts", [[0, 7], [1, 10**15]])
    def test_round_trips_with_extremely_skewed_frequencies(self, counts):
        table = FrequencyTable.from_counts(np.array(counts))
        symbols = np.resize(np.flatnonzero(counts), 3000)
        assert np.array_equal(
            table.decode(*table.encode(symbols), len(symbols)), symbols
        )

    def test_detects_corrupt_bytes_and_mismatched_frequency_table(self):
        table = FrequencyTable.from_counts(np.arange(1, 9))
        block = encode_block(
            table, pa.array([7, None]), np.array([30, 10]), np.arange(40) % 8
        )
        assert decode_block(table, block)[0].to_pylist() == [7, None]
        for offset in range(len(block)):
            with pytest.raises(ValueError, match="checksum"):
                decode_block(
                    table,
                    block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
                )
        with pytest.raises(ValueError, match="another frequency table"):
            decode_block(FrequencyTable.from_counts(np.ones(8, int)), block)


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    "tokenizer",
    [STORAGE_TOKENIZER, PACKING_TOKENIZER],
    ids=lambda tokenizer: tokenizer.path,
)
def test_decode_matches_library_for_all_token_ids(tokenizer):
    ids = np.random.default_rng(1).permutation(tokenizer.n_ids())
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer.path)
    )
    assert tokenizer.decode(ids) == reference_tokenizer.decode(
        ids.tolist(), skip_special_tokens=False
    )


class TestTokenFiles:
    def test_job_reports_offset_and_checksum_per_document(
        self, spark, sample, tmp_path
    ):
        expected, start = [], 0
        for row in sorted(sample.rows("documents"), key=itemgetter("doc_id")):
            ids = reference_token_ids(STORAGE_TOKENIZER, row["text"])
            expected.append((row["doc_id"], start, len(ids), checksum(ids)))
            start += len(ids)
        result = jobs.token_files(spark, sample.folder, tmp_path)
        assert result.dtypes == [
            (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
        ]
        assert sorted(result.collect()) == expected

    def test_round_trip_preserves_documents_in_id_order(self, spark, tmp_path):
        rows = edge_case_rows() + [
            (number * 37 % 101, prose(300, number)) for number in range(101)
        ]
        folder = tmp_path / "some tokens"
        write_token_files(
            make_docs_df(spark, rows),
            str(folder),
            STORAGE_TOKENIZER,
            shard_tokens=50_000,
            block_tokens=8000,
        )
        rows.sort(key=lambda row: (row[0] is not None, row[0]))
        expected_ids = [
            reference_token_ids(STORAGE_TOKENIZER, text) for _, text in rows
        ]
        starts = accumulate(map(len, expected_ids), initial=0)
        actual_rows = sorted(
            read_token_files(spark, str(folder)).collect(), key=itemgetter("start")
        )
        assert [(*row[:3], unpack_token_ids(row.ids)) for row in actual_rows] == [
            (doc_id, start, len(ids), ids)
            for (doc_id, _), start, ids in zip(rows, starts, expected_ids)
        ]

        with pytest.raises(FileExistsError):
            write_token_files(make_docs_df(spark, rows), str(folder), STORAGE_TOKENIZER)
        _, second_shard, *_ = sorted(folder.glob("*.rans"))
        second_shard.write_bytes(second_shard.read_bytes()[:-1])
        with pytest.raises(PythonException, match="checksum"):
            read_token_files(spark, str(folder)).collect()

    def test_empty_input_writes_empty_corpus(self, spark, tmp_path):
        write_token_files(make_docs_df(spark, []), str(tmp_path), STORAGE_TOKENIZER)
        assert read_token_files(spark, str(tmp_path)).collect() == []


class TestPacking:
    @pytest.mark.parametrize("seed", range(20))
    def test_histogram_plan_matches_worst_fit_decreasing(self, seed):
        lengths = random.Random(seed).choices(range(1, 9 + seed), k=300)
        pack_lengths = []
        for length in sorted(lengths, reverse=True):
            if pack_lengths and min(pack_lengths) + length <= 28:
                pack_lengths[pack_lengths.index(min(pack_lengths))] += length
            else:
                pack_lengths.append(length)
        planned = [
            list(pattern.elements())
            for pattern, n in plan_patterns(Counter(lengths), 28)
            for _ in range(n)
        ]
        assert sorted(map(sum, planned)) == sorted(pack_lengths) and sorted(
            sum(planned, [])
        ) == sorted(lengths)

    def test_plan_size_is_bounded_for_large_corpus(self):
        assert (
            len(
                plan_patterns(
                    {length: 10**12 // length for length in range(1, 257)}, 256
                )
            )
            <= 2 * 256
        )

    def test_packs_each_token_exactly_once_without_gaps(self, spark):
        rows = edge_case_rows() + [
            (number, prose(number % 90, number) if number % 3 else "same")
            for number in range(600)
        ]
        packed = pack_documents(
            make_docs_df(spark, rows), PACKING_TOKENIZER, max_length=256
        )
        pieces = collect_rows(packed)
        tokenized_docs = [
            (doc_id, reference_token_ids(PACKING_TOKENIZER, text))
            for doc_id, text in rows
        ]
        assert Counter(
            (
                row["doc_id"],
                row["start"],
                row["doc_tokens"],
                *unpack_token_ids(row["ids"]),
            )
            for row in pieces
        ) == (
            Counter(
                (doc_id, start, len(ids), *ids[start : start + 256])
                for doc_id, ids in tokenized_docs
                for start in range(0, len(ids), 256)
            )
        )
        for row in pieces:
            assert (row["length"], row["ids_crc32"]) == (
                len(row["ids"]) // 4,
                zlib.crc32(row["ids"]),
            )

        by_sequence = group_by(
            sorted(pieces, key=itemgetter("offset")), itemgetter("sequence_id")
        )
        assert sorted(by_sequence) == list(range(len(by_sequence)))
        assert sum(row["length"] for row in pieces) > 0.99 * 256 * len(by_sequence)
        for sequence in collect_rows(
            assemble_sequences(packed, pad_id=300, max_length=256)
        ):
            sequence_pieces = by_sequence.pop(sequence["sequence_id"])
            *offsets, n_tokens = accumulate(
                (row["length"] for row in sequence_pieces), initial=0
            )
            assert [
                row["offset"] for row in sequence_pieces
            ] == offsets and n_tokens <= 256
            padding = [] if n_tokens.bit_count() == 1 else [300] * (256 - n_tokens)
            assert (
                unpack_token_ids(sequence["ids"])
                == unpack_token_ids(b"".join(row["ids"] for row in sequence_pieces))
                + padding
            )
        assert not by_sequence

    def test_job_reports_all_pieces_per_document(self, spark, sample):
        columns = [
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
        ]
        tokens_by_doc = {
            row["doc_id"]: reference_token_ids(PACKING_TOKENIZER, row["text"])
            for row in sample.rows("documents")
        }
        pieces = [
            (doc_id, start, ids[start : start + 2048])
            for doc_id, ids in tokens_by_doc.items()
            for start in range(0, len(ids), 2048)
        ]
        result = jobs.packed_pieces(spark, sample.folder)
        assert result.dtypes == [(name, "bigint") for name in columns]
        expected = [
            (doc_id, start, len(ids), checksum(ids), len(tokens_by_doc[doc_id]))
            for doc_id, start, ids in pieces
        ]
        assert sorted(result.select(columns[:5]).collect()) == sorted(expected)

    def test_empty_input_returns_no_pieces(self, spark):
        assert (
            pack_documents(make_docs_df(spark, []), PACKING_TOKENIZER).collect() == []
        )
