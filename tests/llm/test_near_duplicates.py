"""Compare near-duplicate groups with a brute-force all-pairs reference."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from screenlens.llm import jobs, near_duplicates
from screenlens.llm.minhash import (
    N_SIGNATURE_HASHES,
    Banding,
    compute_long_lsh_keys,
    max_differing_bits,
    compute_minhashes,
    iter_shingle_sets,
    compute_signatures,
)
from screenlens.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from screenlens.sources.workspace import checkpoint
from tests.llm.documents import make_docs_df, edge_case_rows, prose
from tests.support.compare import assert_same_rows


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_duplicates(rows, similarity, pairs=None):
    shingle_sets = {
        doc_id: shingles(text, similarity.shingle_words) for doc_id, text in rows
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in pairs or combinations(
        [
            doc_id
            for doc_id in shingle_sets
            if doc_id is not None and shingle_sets[doc_id]
        ],
        2,
    ):
        is_match = 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= similarity.min_percent * len(shingle_sets[a] | shingle_sets[b])
        if is_match and groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": min_id,
            "kept": doc_id == min_id,
        }
        for doc_id, min_id in ((doc_id, min(groups[doc_id])) for doc_id, _ in rows)
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], ["the"], ["of"], [f"new{rng.randrange(50)}"]]
        )
    return " ".join(words)


def test_groups_match_brute_force(spark):
    """Cover a large group with many borderline members, small groups, a long chain, and pairs at and below the threshold."""
    rng = random.Random(6)
    long_text = prose(400, 7).split()
    texts = [
        apply_random_edits(prose(90, 8), rng.randrange(6), rng) for _ in range(400)
    ]
    texts += [
        apply_random_edits(prose(120, 100 + i // 4), rng.randrange(5), rng)
        for i in range(160)
    ]
    texts += [" ".join(long_text[start : start + 150]) for start in range(0, 250, 10)]
    texts += [
        " ".join(f"{word}{n}" for n in range(size + 2))
        for word, size in zip("aabb", (100, 85, 100, 84))
    ]
    texts += ["TWO\twords", "É one", "é one"]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows()]
    similarity = SimilarityConfig(shingle_words=3, min_percent=85)
    assert_same_rows(
        find_near_duplicates(make_docs_df(spark, rows), similarity),
        brute_force_near_duplicates(rows, similarity),
    )


@pytest.mark.parametrize("n_pages", [2000, 8000])
def test_templated_pages_generate_few_candidate_pairs(
    spark, monkeypatch, record_property, n_pages
):
    """Each of 20 template slots takes one of four values. Two pages match if and only if at most five slots differ."""
    values = np.random.default_rng(1).integers(4, size=(n_pages, 20), dtype=np.int8)
    rows = [
        (
            page,
            " ".join(
                f"w{n}-{slots[n // 10]}" if n % 10 == 5 else f"w{n}" for n in range(200)
            ),
        )
        for page, slots in enumerate(values.tolist())
    ]
    candidate_pairs = [
        (a, int(b))
        for a in range(n_pages)
        for b in np.flatnonzero((values[:a] != values[a]).sum(axis=1) < 8)
    ]
    similarity = SimilarityConfig(shingle_words=3, min_percent=85)
    verify_pairs = near_duplicates._confirmed
    pair_counts = []

    def count_and_verify_pairs(pairs, *args):
        pair_counts.append((pairs := checkpoint(pairs)).count())
        return verify_pairs(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_verify_pairs)
    expected = brute_force_near_duplicates(rows, similarity, candidate_pairs)
    assert_same_rows(
        find_near_duplicates(make_docs_df(spark, rows), similarity), expected
    )
    record_property("pairs_compared", pair_counts)
    assert (
        not all(row["kept"] for row in expected)
        and sum(pair_counts) < 0.02 * n_pages**2 / 2
    )


def test_job_matches_brute_force(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in sample.rows("documents")]
    result = jobs.near_duplicates(spark, sample.folder)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert_same_rows(
        result,
        brute_force_near_duplicates(
            rows, SimilarityConfig(shingle_words=3, min_percent=85)
        ),
    )


def test_signatures_and_long_keys_have_expected_false_negative_rate_at_threshold():
    texts = [
        " ".join(f"{pair}-{n}" for n in range(size))
        for pair in range(2000)
        for size in (100, 85)
    ]
    shingle_sets = list(iter_shingle_sets(pa.array(texts), 1))
    bits = compute_signatures(shingle_sets).view(np.uint64)
    keys = compute_long_lsh_keys(
        compute_minhashes(shingle_sets, N_SIGNATURE_HASHES), 0.85, 0.02, 128
    )
    assert (
        0.005
        < np.mean(
            np.bitwise_count(bits[::2] ^ bits[1::2]).sum(axis=1)
            > max_differing_bits(0.85, 0.02)
        )
        < 0.03
    )
    assert 0.005 < np.mean((keys[::2] != keys[1::2]).all(axis=1)) < 0.03


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_docs_df(spark, [])).collect() == []


def test_half_key_collision_rate_matches_banding_assumption():
    banding = Banding.for_similarity(0.85, 1e-4)
    texts = [
        " ".join(f"{pair}-{n}" for n in range(size))
        for pair in range(500)
        for size in (100, 85)
    ]
    keys = banding.half_keys(list(iter_shingle_sets(pa.array(texts), 1)))
    collisions = keys[::2] == keys[1::2]
    assert abs(collisions.mean() - 0.85**4) < 0.02
    assert collisions.reshape(500, 2, -1).any(axis=2).all()
    assert not np.any(keys[:-2] == keys[2:])
