"""Compare collocations with a brute-force count of every phrase. The texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from screenlens.llm import collocations, jobs
from screenlens.llm.collocations import get_top_collocations, find_collocations
from screenlens.llm.jobs_sql import COLLOCATIONS_SQL
from screenlens.llm.misra_gries import Summary
from screenlens.llm.phrase_counts import count_frequent_phrases
from tests.llm.documents import make_docs_df, edge_case_rows, query
from tests.support.compare import assert_same_rows

LANGUAGES = ["en", None, "und", ""]
TEXT_FRAGMENTS = [
    "New York",
    "new york City",
    "ha",
    "ha ha",
    "of",
    "the",
    "É",
    "é",
    "a\xa0b",
    "\0",
    "🎬",
    "ｚ",
    "end.",
    "so,\r",
]


def corpus_rows():
    rng = random.Random(5)
    words = [*TEXT_FRAGMENTS * 20, *map(str, range(150))]
    texts = [
        "".join(word + rng.choice(" \t ") for word in rng.choices(words, k=40))
        for _ in range(300)
    ]
    return [*enumerate(texts), *edge_case_rows()]


def with_languages(spark, rows):
    return make_docs_df(spark, rows).withColumn(
        "lang", lit(LANGUAGES)[expr("pmod(ifnull(doc_id, 0), 4)")]
    )


def reference_counts(rows):
    counts = Counter()
    for doc_id, text in rows:
        language = (
            "und"
            if (raw_language := LANGUAGES[(doc_id or 0) % 4]) is None
            else raw_language
        )
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            counts[language, ()] += len(words)
            counts.update(
                (language, tuple(words[i : i + n]))
                for n in (1, 2, 3, 4)
                for i in range(len(words) - n + 1)
            )
    return counts


def reference_collocations(rows, min_count, top_n):
    counts, scored = reference_counts(rows), []
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    nested = {
        (language, words[i:j])
        for (language, words), count in candidates.items()
        for i in range(len(words))
        for j in range(i + 2, len(words) + 1)
        if j - i < len(words) and 100 * count >= 80 * counts[language, words[i:j]]
    }
    for language, words in candidates.keys() - nested:
        count, phrase = counts[language, words], " ".join(words)
        splits = [
            (k, counts[language, words[:k]], counts[language, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, left, right = min(
            (2_000_000 * count // (left + right), k, left, right)
            for k, left, right in splits
        )
        values = {
            "lang": language,
            "phrase": phrase,
            "a": count,
            "l": left,
            "r": right,
            "score": score,
        }
        scored.append(
            (
                (-score, -count, phrase.encode(), language),
                values | {"n": counts[language, ()]},
            )
        )
    ranks = Counter()
    for _, row in sorted(scored):
        ranks[row["lang"]] = row["rank"] = ranks[row["lang"]] + 1
    return [row for _, row in scored if row["rank"] <= top_n]


@given(
    st.lists(st.lists(st.integers(0, 40) | st.integers(0, 3), max_size=60)),
    st.integers(1, 20),
)
def test_merged_summaries_keep_every_frequent_key(streams, threshold):
    exact_counts = Counter(key for stream in streams for key in stream)
    merged = Summary.guaranteeing(threshold, exact_counts.total())
    for stream in streams:
        summary = Summary(merged.capacity)
        summary.merge(np.array(stream, np.uint32), np.ones(len(stream), np.uint8))
        merged.merge(summary.keys, summary.counts, summary.error)
    assert len(merged.keys) <= merged.capacity and merged.error < threshold
    assert all(
        0 <= exact_counts[key] - count <= merged.error
        for key, count in zip(merged.keys, merged.counts)
    )
    assert {key for key in exact_counts if exact_counts[key] >= threshold} <= set(
        merged.possibly_reaching(threshold)
    )


@pytest.mark.parametrize(
    ("n_partitions", "limits"),
    [(8, {}), (1, {"slice_bytes": 2000}), (3, {"max_filter_bytes": 0})],
)
def test_counts_are_exact_regardless_of_slice_and_filter_size(
    spark, settings, n_partitions, limits
):
    settings({"spark.sql.shuffle.partitions": n_partitions})
    rows = corpus_rows()
    counts = count_frequent_phrases(with_languages(spark, rows), 12, 4, **limits)
    expected = [
        (lang, " ".join(words), n)
        for (lang, words), n in reference_counts(rows).items()
        if n >= 12
    ]
    assert sorted(counts.collect()) == sorted(expected)


def test_scores_nesting_and_ties_match_reference(spark):
    rows = corpus_rows()
    expected = reference_collocations(rows, 3, 400)
    assert len(expected) > 900
    assert_same_rows(
        get_top_collocations(find_collocations(with_languages(spark, rows), 3), 400),
        expected,
    )


def test_large_count_products_do_not_overflow(spark, monkeypatch):
    large_counts = {
        "": 2**63 - 1,
        "a": 2**62 + 1,
        "b": 2**62 + 5,
        "a b": 2**62,
        "b a": 2**61,
        "a b a": 2**61,
    }
    counts = spark.createDataFrame(
        [("en", *entry) for entry in large_counts.items()], ["lang", "phrase", "count"]
    )
    monkeypatch.setattr(collocations, "count_frequent_phrases", lambda *args: counts)
    assert dict(find_collocations(counts).select("phrase", "score").collect()) == {
        "a b": 999_999,
        "a b a": 499_999,
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " . ")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert (
        get_top_collocations(find_collocations(make_docs_df(spark, rows), 1)).collect()
        == []
    )


def test_job_matches_reference_sql(spark, sample):
    result = jobs.collocations(spark, sample.folder)
    expected = query(sample, COLLOCATIONS_SQL)
    assert result.columns == list(expected[0]) and {
        dtype for _, dtype in result.dtypes
    } == {"string", "bigint"}
    assert_same_rows(result, expected)
