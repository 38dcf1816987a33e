"""Tests for the toxicity and quality classifiers. The insults and low-quality texts here are synthetic."""

import base64
import math
import random
import re
import string
import zlib
from collections import Counter
from functools import cache, reduce
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from screenlens.llm import jobs
from screenlens.llm.compression_quality import score_quality, train_quality_model
from screenlens.llm.corpus import read_corpus_table
from screenlens.llm.labelled import draw_sample, get_training_labels
from screenlens.llm.string_kernel import Landmarks, SubsequenceKernel
from screenlens.llm.toxicity import Sentences, score_toxicity, train_toxicity_model
from screenlens.llm.words import chain
from tests.llm.documents import make_docs_df, make_labels_df, edge_case_rows, prose
from tests.support.compare import collect_rows

INSULTS = ("nincompoop", "blockhead", "dimwit")


def make_toxic_text(insult, seed):
    return f"{prose(15, seed)} ba {insult} ke. {prose(15, -seed)} lo {insult}."


def make_all_caps_text(seed):
    return "!! ".join(prose(150, seed).upper().split())


def make_menu_text(n_words, seed):
    rng = random.Random(seed)
    return "".join(
        word + rng.choice([" | ", " "]) for word in prose(n_words, seed).split(" ")
    )


def scores_in_order(scored_df, rows):
    scored_rows = collect_rows(scored_df)
    assert Counter(row["doc_id"] for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= row["score"] <= 1 for row in scored_rows)
    scores_by_id = {row["doc_id"]: row["score"] for row in scored_rows}
    return [scores_by_id[doc_id] for doc_id, _ in rows]


@cache
def hashed(letters):
    """Return the kernel's 20-bit hash of a subsequence. A few collisions are expected with hundreds of landmarks."""
    return (
        int(reduce(chain, np.array([*map(ord, letters), 0], np.uint64)[:, None])[0])
        >> 44
    )


def listed(word, key=str):
    padded, weights = f"^{word}$", Counter()
    for indices in (
        *combinations(range(len(padded)), 3),
        *combinations(range(len(padded)), 4),
    ):
        if (gaps := indices[-1] - indices[0] + 1 - len(indices)) <= 2:
            weights[key("".join(padded[i] for i in indices))] += 0.6**gaps
    return {
        letters: weight / math.hypot(*weights.values())
        for letters, weight in weights.items()
    }


def test_kernel_matches_brute_force_subsequence_enumeration():
    words = ("dimwit", "diimwit", "dimxwit", "timid", "aaaaaa", "a", "pézö")
    vectors = list(map(listed, words))
    expected = [
        [sum(a[letters] * b.get(letters, 0) for letters in a) ** 2 for b in vectors]
        for a in vectors
    ]
    landmarks = Landmarks(SubsequenceKernel(), words)
    (actual,) = landmarks.similarities(pa.array(words))
    whitened = actual @ landmarks.whitening()
    assert np.allclose(actual, expected, atol=1e-5) and np.allclose(
        whitened @ whitened.T, expected, atol=1e-5
    )


def test_toxicity_margins_and_scores_match_reference(spark):
    training = [
        (n, make_toxic_text(INSULTS[n % 3], n) if n % 4 == 0 else prose(34, n))
        for n in range(1, 241)
    ]
    model = train_toxicity_model(
        make_docs_df(spark, training),
        make_labels_df(spark, {n: int(n % 4 == 0) for n, _ in training}),
    )
    classifier, rng = model.machine, random.Random(6)
    landmarks = [
        (weight, listed(word, hashed))
        for weight, word in zip(classifier.coefficients, classifier.landmarks.words)
    ]

    @cache
    def score_word(word):
        vector = listed(word, hashed)
        return sum(
            weight * sum(vector[key] * landmark.get(key, 0) for key in vector) ** 2
            for weight, landmark in landmarks
        )

    def is_obfuscation_candidate(window, insult):
        same_ends = (window[0], window[-1]) == (insult[0], insult[-1])
        return (
            same_ends
            and set(insult) <= set(window)
            and 0 <= len(window) - len(insult) <= 2
        )

    def compute_margin(words, start, end):
        windows = ["".join(words[i : i + n]) for i in range(start, end) for n in (2, 3)]
        candidates = [
            window
            for window in windows
            if any(
                is_obfuscation_candidate(window, insult)
                for insult in classifier.insults
            )
        ]
        return (
            max(
                sum(map(score_word, words[start:end])),
                *map(score_word, words[start:end] + candidates),
            )
            + classifier.bias
        )

    def compute_features(total_score, n_words):
        return [
            math.log1p(total_score / (1 + n_words / 100) ** power) for power in (1, 0.5)
        ]

    choices = [
        "dimwit",
        "block head",
        "nincomxpoop",
        "timid",
        "bako",
        "kelo",
        "mira",
        "tuna",
        "lone",
        "sabe",
        "rivo",
    ]
    for n_sentences in (1, 1, 2, 5, 120):
        sentences = [
            " ".join(["so", *rng.sample(choices, rng.randint(1, 4))]).split()
            for _ in range(n_sentences)
        ]
        words, bounds = sum(sentences, []), [0, *accumulate(map(len, sentences))]
        margins = [
            compute_margin(words, start, end) for start, end in zip(bounds, bounds[1:])
        ]
        sentence_scores = {
            start: min(max(margin + 0.5, 0), 2)
            for start, margin in zip(bounds, margins)
        }
        max_window_score = max(
            sum(
                score
                for start, score in sentence_scores.items()
                if 0 <= start - window_start < 200
            )
            for window_start in sentence_scores
        )
        features = np.maximum(
            compute_features(sum(sentence_scores.values()), len(words)),
            compute_features(max_window_score, min(len(words), 200)),
        )
        odds = math.exp(
            model.calibration.slopes @ features + model.calibration.intercept
        )

        texts = pa.array([" ".join(f"{' '.join(sentence)}." for sentence in sentences)])
        split = Sentences.split(texts)
        assert classifier.margins(
            split, classifier.pulls(split.words.vocabulary)
        ) == pytest.approx(margins, abs=1e-3)
        assert model.scores(texts) == pytest.approx([odds / (1 + odds)], abs=1e-3)


def test_detects_insults_obfuscated_with_spaces_and_inserted_characters(spark):
    training = [
        (n, make_toxic_text(INSULTS[n % 3], n) if n % 4 == 0 else prose(34, n))
        for n in range(1, 241)
    ]
    labels = make_labels_df(
        spark,
        {n: int(n % 4 == 0) for n, _ in training}
        | {9000: 1, 9001: 0, 9003: None, None: 1},
    )
    model = train_toxicity_model(
        make_docs_df(spark, training + edge_case_rows()), labels
    )
    spellings = [
        "dimwit",
        "DIMWIT!!",
        "diimwit",
        "dimxwit",
        "d.i.m.w.i.t",
        "d i m w i t",
        "block-head",
        "nincoompoop",
    ]
    spellings += [
        "dim wit",
        "b lockhead",
        "nin com poop",
        "block hexad",
        "blxockheyad",
        "niqncomzpoop",
    ]
    toxic = [
        (n, make_toxic_text(spelling, 500 + n)) for n, spelling in enumerate(spellings)
    ]
    toxic.append(
        (
            99,
            prose(3000, 9)
            + " ".join(make_toxic_text("dimwit", seed) for seed in range(40)),
        )
    )
    rows = toxic + edge_case_rows()
    scores = scores_in_order(score_toxicity(make_docs_df(spark, rows), model), rows)
    assert [score >= 0.5 for score in scores] == [True] * len(toxic) + [False] * len(
        edge_case_rows()
    )


def train_on_sample(spark, sample, train, label):
    docs, labels = (
        read_corpus_table(spark, sample.folder, name)
        for name in ("documents", "labels")
    )
    return train(docs, get_training_labels(labels, label))


def test_toxicity_recall_is_robust_to_obfuscation(spark, sample):
    model = train_on_sample(spark, sample, train_toxicity_model, "toxic")
    rng = random.Random(1)
    toxic_ids = {row["doc_id"] for row in sample.rows("labels") if row["toxic"]}
    texts = [
        row["text"] for row in sample.rows("documents") if row["doc_id"] in toxic_ids
    ]

    def count_detected(*insertions):
        def obfuscate(match):
            letters = list(match[0])
            for choices in insertions:
                letters.insert(rng.randrange(1, len(letters)), rng.choice(choices))
            return "".join(letters)

        obfuscated = [
            re.sub(rf"(?i)\b({'|'.join(model.machine.insults)})\b", obfuscate, text)
            for text in texts
        ]
        return np.sum(model.scores(pa.array(obfuscated)) >= jobs.TOXICITY_THRESHOLD)

    alphabet = string.ascii_lowercase
    assert (
        min(
            count_detected(" "),
            count_detected(alphabet),
            count_detected(alphabet, alphabet),
            count_detected(alphabet, " "),
        )
        >= 0.85 * count_detected()
        > 0
    )


def test_quality_scores_match_compression_reference_and_reject_noise(spark, sample):
    model = train_on_sample(spark, sample, train_quality_model, "quality")
    rng = random.Random(1)
    texts = [
        row["text"]
        for row in sample.rows("documents")
        if 0 < len(row["text"].encode()) <= 3072
    ]

    def get_compressed_sizes(dictionary):
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
        )
        return np.array([len(compressor.compress(text.encode())) for text in texts])

    good_sizes = get_compressed_sizes(model.good)
    bad_sizes = get_compressed_sizes(model.bad)
    raw_sizes = np.array([len(text.encode()) for text in texts])
    saving = (bad_sizes - good_sizes + 128 * model.usual.saving) / (
        bad_sizes + good_sizes + 128
    )
    ratio_deviation = np.log((good_sizes / model.usual.ratio + 128) / (raw_sizes + 128))
    features = [saving, ratio_deviation.clip(max=0), ratio_deviation.clip(min=0)]
    odds = np.exp(model.calibration.slopes @ features + model.calibration.intercept)
    assert model.scores(pa.array(texts)) == pytest.approx(odds / (1 + odds))
    noise = [
        "".join(rng.choices(symbols, k=2000))
        for symbols in (string.digits, string.ascii_lowercase + "    ")
    ]
    assert (
        model.scores(
            pa.array([*noise, base64.b64encode(rng.randbytes(1500)).decode()])
        ).max()
        < jobs.QUALITY_THRESHOLD
    )


def test_clean_text_does_not_dilute_a_toxic_passage(spark):
    training = [
        (n, prose(100 + n, n) + f" ba {INSULTS[n % 3]} ke." * 3 * (n % 4 == 0))
        for n in range(1, 241)
    ]
    labels = make_labels_df(spark, {n: int(n % 4 == 0) for n, _ in training})
    model = train_toxicity_model(make_docs_df(spark, training), labels)
    passage = f"{make_toxic_text('dimwit', 500)} {make_toxic_text('blockhead', 501)}"
    clean = prose(20_000, 502).split(" ")
    embedded = [
        " ".join([*clean[:offset], passage, *clean[offset:]])
        for offset in (0, 9_970, 20_000)
    ]
    rows = list(enumerate([passage, *embedded, " ".join(clean)]))
    scores = scores_in_order(score_toxicity(make_docs_df(spark, rows), model), rows)
    assert [score >= jobs.TOXICITY_THRESHOLD for score in scores] == [
        True,
        True,
        True,
        True,
        False,
    ]
    assert model.scores(pa.array([text for _, text in rows])) == pytest.approx(scores)


def test_quality_model_separates_low_quality_text_from_prose(spark):
    training = [
        (n, make_all_caps_text(n) if n % 4 == 0 else prose(150, n))
        for n in range(1, 201)
    ]
    labels = make_labels_df(
        spark,
        {n: int(n % 4 != 0) for n, _ in training} | {9000: 1, 9003: None, None: 0},
    )
    model = train_quality_model(
        make_docs_df(spark, training + edge_case_rows()), labels, dictionary_bytes=8192
    )
    rows = [
        (1, make_all_caps_text(500)),
        (2, prose(150, 501)),
        (3, None),
        (4, ""),
        *edge_case_rows(),
    ]
    bad_score, good_score, null_score, empty_score, *_ = scores_in_order(
        score_quality(make_docs_df(spark, rows), model), rows
    )
    assert bad_score < 0.1 and good_score > 0.9 and null_score == empty_score == 0


def test_low_quality_text_scores_low_regardless_of_length(spark):
    training = [(n, prose(150, n)) for n in range(1, 201)]
    training += [
        (n, make_menu_text(150, n) if n % 4 else prose(15, n) * 10)
        for n in range(201, 301)
    ]
    labels = make_labels_df(spark, {n: int(n <= 200) for n, _ in training})
    model = train_quality_model(
        make_docs_df(spark, training), labels, dictionary_bytes=8192
    )
    bad_text = make_menu_text(20_000, 500)
    good_text = prose(20_000, 501)
    for size in (3_000, 30_000, 100_000):
        bad_score, good_score = model.scores(
            pa.array([bad_text[:size], good_text[:size]])
        )
        assert bad_score < 0.1 and good_score > 0.9
    rows = list(
        enumerate(
            [
                good_text[:4000] + bad_text,
                good_text[:2000] * 50,
                bad_text[:4000] + good_text,
            ]
        )
    )
    scores = scores_in_order(score_quality(make_docs_df(spark, rows), model), rows)
    assert [score >= jobs.QUALITY_THRESHOLD for score in scores] == [False, False, True]


@pytest.mark.parametrize(
    ("train", "score", "labels", "expected"),
    [
        (train_toxicity_model, score_toxicity, {}, 1 / 3),
        (train_toxicity_model, score_toxicity, {1: 0}, 1 / 5),
        (train_quality_model, score_quality, {}, 1 / 2),
        (train_quality_model, score_quality, {1: 1}, 2 / 3),
    ],
)
def test_scores_fall_back_to_prior_with_insufficient_training_data(
    spark, train, score, labels, expected
):
    rows = [(1, "some words"), (2, None)]
    model = train(
        make_docs_df(spark, rows if labels else []), make_labels_df(spark, labels)
    )
    assert scores_in_order(
        score(make_docs_df(spark, rows), model), rows
    ) == pytest.approx([expected] * 2)
    assert score(make_docs_df(spark, []), model).collect() == []


def test_training_sample_respects_limits_and_excludes_held_out_rows(spark):
    rows = [
        (doc_id, f"{doc_id} {'x' * random.Random(doc_id).randrange(20)}")
        for doc_id in range(2000)
    ]
    labels = get_training_labels(
        make_labels_df(spark, {doc_id: int(doc_id % 10 == 0) for doc_id, _ in rows}),
        "label",
    )
    sample = draw_sample(
        make_docs_df(spark, rows + rows), labels, max_rows=50, max_bytes=600
    )
    texts = np.array(sample.texts.to_pylist())
    assert len(set(texts)) == len(texts) and all(
        zlib.crc32(text.split()[0].encode()) % 5 for text in texts
    )
    assert all(
        550 < len("".join(texts[sample.labels == label])) <= 600 for label in (0, 1)
    )
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(
        0.1, abs=0.02
    )


@pytest.mark.parametrize("train", [train_toxicity_model, train_quality_model])
def test_max_text_share_allows_long_texts_in_training(spark, train):
    rows = [
        (n, " ".join(make_toxic_text("dimwit", 20 * n + k) for k in range(20)))
        for n in range(4)
    ]
    rows += [(n, prose(700, 100 + n)) for n in range(4, 8)]
    docs = make_docs_df(spark, rows)
    labels = make_labels_df(spark, {n: int(n < 4) for n, _ in rows})
    assert not train(docs, labels, max_bytes=32_000).calibration.slopes.any()
    assert train(
        docs, labels, max_bytes=32_000, max_text_share=1
    ).calibration.slopes.any()


def test_fit_sentences_affects_classifier_coefficients(spark):
    rows = [
        (n, make_toxic_text(INSULTS[n % 3], n) if n % 4 == 0 else prose(34, n))
        for n in range(1, 121)
    ]
    docs = make_docs_df(spark, rows)
    labels = make_labels_df(spark, {n: int(n % 4 == 0) for n, _ in rows})
    small_fit, large_fit = (
        train_toxicity_model(docs, labels, fit_sentences=n).machine for n in (4, 8000)
    )
    assert small_fit.coefficients != large_fit.coefficients


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.toxicity_scores, "toxic"), (jobs.quality_scores, "quality")],
)
def test_held_out_accuracy(spark, sample, job, label):
    results = {row["doc_id"]: row for row in collect_rows(job(spark, sample.folder))}
    assert len(results) == len(sample.arrow("documents"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in results.items()
    )
    labelled_results = [
        (row[label], results[row["doc_id"]]) for row in sample.rows("labels")
    ]
    assert (
        np.mean(
            [
                true_label == row["predicted"]
                for true_label, row in labelled_results
                if row["held_out"]
            ]
        )
        >= 0.93
    )
