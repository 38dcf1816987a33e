"""Tests for Stupid Backoff scoring against reference implementations and hand-computed values."""

import math
import unicodedata
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from screenlens.llm import jobs
from screenlens.llm.backoff import count_ngrams, score_with_backoff
from screenlens.llm.jobs_sql import BACKOFF_SCORES_SQL
from screenlens.llm.ragged import sizes_to_offsets, encode_varints, decode_varints
from screenlens.sources.tables import write_table
from tests.llm.documents import make_docs_df, edge_case_rows, prose
from tests.support.compare import assert_same_rows


def test_self_scoring_matches_sql_and_explodes_corpus_once(spark, capsys):
    rows = [
        (doc_id, f"{prose(40, doc_id)} {prose(20, doc_id % 5)}")
        for doc_id in range(100)
    ]
    docs = make_docs_df(spark, rows + edge_case_rows())
    expected = (
        duckdb.connect()
        .register("documents", docs.toArrow())
        .sql(BACKOFF_SCORES_SQL)
        .to_arrow_table()
    )
    scored = score_with_backoff(docs, block_bytes=20_000)
    assert_same_rows(scored, expected.to_pylist())
    scored.explain()
    assert (
        capsys.readouterr()
        .out.split("== Initial Plan ==")[0]
        .count("FlatMapGroupsInArrow")
        == 2
    )


@pytest.mark.parametrize("n_partitions", [4, 8])
def test_job_matches_python_reference_across_partition_counts(
    spark, sample, settings, n_partitions
):
    def tokenize(text):
        return (
            "".join(
                c for c in text.lower() if not unicodedata.category(c).startswith("P")
            )
            .encode()
            .split()
        )

    words_by_doc = {
        row["doc_id"]: tokenize(row["text"]) for row in sample.rows("documents")
    }
    ngrams_by_doc = {
        doc_id: [
            tuple(words[end - n : end])
            for end in range(1, len(words) + 1)
            for n in range(min(end, 3) + 1)
        ]
        for doc_id, words in words_by_doc.items()
    }
    corpus_counts = Counter(
        ngram for doc_ngrams in ngrams_by_doc.values() for ngram in doc_ngrams
    )
    expected = []
    for doc_id, words in words_by_doc.items():
        leave_one_out_counts = {
            ngram: corpus_counts[ngram] - n
            for ngram, n in Counter(ngrams_by_doc[doc_id]).items()
        }
        log_score = 0.0
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(end - 3, 0) : end])
            while len(ngram) > 1 and not leave_one_out_counts[ngram]:
                ngram, log_score = ngram[1:], log_score + math.log(0.4)
            log_score += math.log(
                (leave_one_out_counts[ngram] + (len(ngram) == 1))
                / (leave_one_out_counts[ngram[:-1]] + (len(ngram) == 1))
            )
        expected.append({"doc_id": doc_id, "log_score": log_score})
    settings({"spark.sql.shuffle.partitions": n_partitions})
    assert_same_rows(
        jobs.backoff_scores(spark, sample.folder).select("doc_id", "log_score"),
        expected,
    )


def test_duplicate_rows_are_distributed_across_partitions(spark):
    scored = score_with_backoff(make_docs_df(spark, [(1, "the same row")] * 4000))
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in scored.selectExpr("spark_partition_id()").collect()
    )
    assert partition_sizes.total() == 4000 and max(
        partition_sizes.values()
    ) < 8000 / min(spark.sparkContext.defaultParallelism, 8)


def test_scores_with_saved_ngram_counts_from_another_corpus(spark, tmp_path):
    training_counts = write_table(
        count_ngrams(make_docs_df(spark, [(1, "a b c"), (2, "A, b d. b c")])),
        str(tmp_path),
    )
    scored = score_with_backoff(
        make_docs_df(spark, [(1, "a b c"), (2, "z b c"), (3, None)]), training_counts
    )
    expected = [
        {
            "doc_id": 1,
            "n_backed_off": 0,
            "n_unseen": 0,
            "log_score": math.log(3 / 9 * 2 / 2 * 1 / 2),
        },
        {
            "doc_id": 2,
            "n_backed_off": 2,
            "n_unseen": 1,
            "log_score": math.log(1 / 9 * 0.4 * 4 / 9 * 0.4 * 2 / 3),
        },
        {"doc_id": 3, "n_backed_off": 0, "n_unseen": 0, "log_score": 0.0},
    ]
    assert_same_rows(scored.drop("n_words", "perplexity"), expected)


def test_empty_input_returns_no_rows(spark):
    assert score_with_backoff(make_docs_df(spark, [])).collect() == []


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1), max_size=5), max_size=5))
def test_varint_encoding_round_trips(sequences):
    values = np.array(sum(sequences, []), np.uint64)
    offsets = sizes_to_offsets([len(sequence) for sequence in sequences])
    decoded_values, decoded_offsets = decode_varints(
        pa.chunked_array([encode_varints(values, offsets)])
    )
    assert np.array_equal(decoded_values, values) and np.array_equal(
        decoded_offsets, offsets
    )
