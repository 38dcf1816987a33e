"""Toxicity scoring with a sentence-level SVM, a subsequence string kernel and a Nyström approximation.

The kernel between two sentences is the sum of the kernels between their words (Gärtner et al., "Multi-instance
kernels", 2002). A sentence's margin is therefore a sum of per-word contributions, and the expensive kernel is
computed once per distinct word. Windows that span spaces are also scored, to catch insults obfuscated by splitting.
A document's score is derived from the margins of all its sentences.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from screenlens.llm.corpus import map_texts, select_texts
from screenlens.llm.labelled import MAX_TEXT_SHARE, Calibration, Sample, draw_sample
from screenlens.llm.ragged import (
    sizes_to_offsets,
    find_run_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sum,
)
from screenlens.llm.string_kernel import (
    Landmarks,
    SubsequenceKernel,
    encode_with_boundary_markers,
)
from screenlens.llm.word_windows import find_candidate_windows
from screenlens.llm.words import (
    WordCache,
    Words,
    replace_in_mixed_words,
    window_hashes,
    window_starts,
)
from screenlens.llm.worker_memory import kept_between_tasks, release_freed_memory

# Longer words and sentences are split into chunks of this size, all of which are scored.
_MAX_WORD_CHARS = 48
_MAX_SENTENCE_WORDS = 32

# Minimum number of consecutive single letters to treat as one spaced-out word.
_MIN_SPACED_LETTERS = 4

# A character n-gram indicates toxicity if it meets these odds ratio and log-likelihood gain thresholds.
_CHAR_NGRAM_SIZES = range(4, 9)
_MIN_ODDS_RATIO = 8.0
_MIN_GAIN = 12.0

# A text is also scored on its most toxic passage of about this many words, so surrounding clean text cannot dilute it.
_PASSAGE_WORDS = 200

# Default maximum number of sentences per class in the SVM's initial training set.
FIT_SENTENCES = 4000

_FIT_PASSES = 3
_N_CALIBRATION_FEATURES = 2

# Training processes one batch of sentences, or one hash partition of the n-grams, at a time. Nothing is dropped.
_POINT_BATCH_SIZE = 1000
_NGRAM_PARTITIONS = 8


@dataclass(frozen=True)
class Sentences:
    """Lowercase words without punctuation or consecutive duplicates; ``bounds`` holds the sentence offsets."""

    words: Words
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Sentences":
        """Split texts into sentences, ending each at a word whose trailing punctuation has ``.``, ``!`` or ``?``."""
        raw = Words.split(texts)
        normalized = replace_in_mixed_words(
            pc.utf8_lower(raw.vocabulary), {r"[^\pL\pN]+": ""}
        )
        too_long = pc.greater(pc.utf8_length(normalized), _MAX_WORD_CHARS)
        chunks = pc.replace_substring_regex(
            normalized.filter(too_long), f".{{{_MAX_WORD_CHARS}}}", r"\0 "
        )
        ends_sentence = pc.match_substring_regex(
            raw.vocabulary, r"[.!?][^\pL\pN]*$"
        ).to_numpy(zero_copy_only=False)
        splits = np.union1d(raw.bounds, np.flatnonzero(ends_sentence[raw.codes]) + 1)

        words = Words(raw.vocabulary, raw.codes, splits).respelled(
            pc.replace_with_mask(normalized, too_long, chunks)
        )
        words = _join_spaced_letters(words)
        first_sentences = np.searchsorted(splits, raw.bounds)
        run_starts = find_run_offsets(
            words.codes, offsets_to_segment_ids(words.bounds[first_sentences])
        )[:-1]
        offsets = np.searchsorted(run_starts, words.bounds)
        n_chunks = -(-np.diff(offsets) // _MAX_SENTENCE_WORDS)
        starts = (
            np.repeat(offsets[:-1], n_chunks)
            + concat_ranges(0 * n_chunks, n_chunks) * _MAX_SENTENCE_WORDS
        )
        return cls(
            Words(words.vocabulary, words.codes[run_starts], offsets[first_sentences]),
            np.append(starts, len(run_starts)),
        )

    def by_text(self) -> np.ndarray:
        """Return the offsets that group sentences by text."""
        return np.searchsorted(self.bounds, self.words.bounds)

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, given per vocabulary entry, over each sentence."""
        return segment_sum(word_values[self.words.codes], self.bounds)


@dataclass(frozen=True)
class SentenceSVM:
    """A trained SVM that classifies a sentence as toxic if ``bias`` plus its word contributions is positive.

    ``insults`` holds the words that it classifies as toxic on their own.
    """

    landmarks: Landmarks
    coefficients: tuple[float, ...]
    bias: float
    insults: tuple[str, ...] = ()

    def pulls(self, words: pa.Array) -> np.ndarray:
        """Return each word's contribution to a sentence's margin."""
        coefficients = np.array(self.coefficients)
        return np.concatenate(
            [
                [],
                *(batch @ coefficients for batch in self.landmarks.similarities(words)),
            ]
        )

    def margins(self, sentences: Sentences, contributions: np.ndarray) -> np.ndarray:
        """Return each sentence's margin, or that of its most toxic word or window if higher.

        ``contributions`` has one value per vocabulary entry. Taking the maximum prevents an insult from being masked
        by harmless words around it or by spaces inside it.
        """
        word_scores = contributions[sentences.words.codes]
        positions, windows = find_candidate_windows(sentences.words, self.insults)
        np.maximum.at(word_scores, positions, self.pulls(windows))
        return (
            np.maximum(
                sentences.sums(contributions),
                np.maximum.reduceat(word_scores, sentences.bounds[:-1]),
            )
            + self.bias
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence-level SVM and the calibration that converts its margins into a document score."""

    machine: SentenceSVM | None
    calibration: Calibration

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        if self.machine is None:
            return self.calibration(np.zeros((len(texts), _N_CALIBRATION_FEATURES)))
        sentences = Sentences.split(texts)
        contributions = kept_between_tasks(_get_contribution_cache, self.machine)(
            sentences.words.vocabulary
        ).to_numpy()
        return self.calibration(
            _compute_calibration_features(
                sentences, self.machine.margins(sentences, contributions)
            )
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 3000,
    max_bytes: int = 4 << 20,
    n_landmarks: int = 512,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    max_text_share: float = MAX_TEXT_SHARE,
    fit_sentences: int = FIT_SENTENCES,
) -> ToxicityModel:
    """Train a model on the documents whose ``label`` in ``labels`` is 1 (toxic) or 0 (clean).

    At most ``max_rows`` texts and ``max_bytes`` bytes are sampled per label; see ``draw_sample``. A text may be one
    labelled sentence or a whole document. Every sentence of a clean text is treated as clean. Most sentences of a
    toxic text are clean too, so only those containing a character n-gram that is far more common in toxic texts count
    as toxic. If that leaves nothing to train on, every score is the smoothed fraction of toxic labels, which is below
    0.5 when there are no labels.

    Texts larger than ``max_text_share`` of ``max_bytes`` (256 KB by default) are excluded. The initial training set
    has at most ``fit_sentences`` each of toxic sentences, clean sentences and obfuscated words. Each pass adds hard
    negatives: up to half that many clean sentences and half that many clean words. Increase ``fit_sentences`` along
    with ``max_rows``.
    """
    sample = draw_sample(docs, labels, max_rows, max_bytes, max_text_share)
    model = fit_toxicity_model(sample, n_landmarks, kernel, fit_sentences)
    release_freed_memory()
    return model


def fit_toxicity_model(
    sample: Sample,
    n_landmarks: int,
    kernel: SubsequenceKernel,
    fit_sentences: int = FIT_SENTENCES,
) -> ToxicityModel:
    """Fit a model on an existing sample; see ``train_toxicity_model``."""
    sentences = Sentences.split(sample.texts)
    release_freed_memory()
    in_toxic_text = sample.labels[offsets_to_segment_ids(sentences.by_text())] == 1
    is_suspect = _flag_suspect_words(sentences.words, sample.labels)
    toxic_ids = np.flatnonzero(
        in_toxic_text & (sentences.sums(is_suspect.astype(int)) > 0)
    )
    if len(toxic_ids) == 0:
        odds = (np.sum(sample.labels == 1) + 0.5) / (np.sum(sample.labels == 0) + 1)
        return ToxicityModel(
            None, Calibration(np.zeros(_N_CALIBRATION_FEATURES), np.log(odds))
        )

    clean_ids = np.flatnonzero(~in_toxic_text)
    svm, margins = _fit_sentence_svm(
        sentences, toxic_ids, clean_ids, is_suspect, n_landmarks, kernel, fit_sentences
    )
    features = _compute_calibration_features(sentences, margins)
    return ToxicityModel(
        svm, Calibration.fit(features, sample.labels, sample.weights, penalty=1.0)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability from 0 to 1 that the text is toxic, for every row.

    A null text is treated as empty and scores like a text with no sign of abuse. Every sentence of a long text is
    scored, and its most toxic passage of about 200 words has the same weight as it would alone. Identical texts get
    identical scores. Duplicate rows and null ids are scored normally, empty input gives empty output, and columns
    other than ``doc_id`` and ``text`` are ignored. No shuffle is required.
    """
    return map_texts(
        select_texts(docs),
        lambda batch: [batch["doc_id"], model.scores(batch["text"])],
        "doc_id BIGINT, score DOUBLE",
    )


def _fit_sentence_svm(
    sentences: Sentences,
    toxic_ids: np.ndarray,
    clean_ids: np.ndarray,
    is_suspect: np.ndarray,
    n_landmarks: int,
    kernel: SubsequenceKernel,
    fit_sentences: int,
) -> tuple[SentenceSVM, np.ndarray]:
    """Fit the SVM with hard negative mining and return it with the margins of all sentences.

    A quarter of the landmarks are the most frequent suspect words, and half are suspect words with inserted letters.
    Such obfuscated words are also positive examples, while candidate windows that occur by chance in clean texts are
    negative examples. After each pass, the highest-scoring clean words are added to the landmarks and, along with the
    highest-scoring clean sentences, to the training set, because they determine the margin.
    """
    vocabulary = sentences.words.vocabulary
    codes = sentences.words.codes
    sizes = np.diff(sentences.bounds)
    n_toxic, n_clean = (
        np.bincount(
            codes[concat_ranges(sentences.bounds[ids], sizes[ids])],
            minlength=len(vocabulary),
        )
        for ids in (toxic_ids, clean_ids)
    )
    rng = np.random.default_rng(0)
    positives, negatives = (
        rng.permutation(ids)[:fit_sentences] for ids in (toxic_ids, clean_ids)
    )
    obfuscated = _sample_obfuscated_words(
        vocabulary, n_toxic * is_suspect, fit_sentences, rng
    )
    landmark_codes = _top_positive_indices(n_toxic * is_suspect, n_landmarks // 4)
    negative_codes = np.empty(0, np.int64)
    suspects = vocabulary.take(landmark_codes)
    obfuscated_landmarks = obfuscated.unique()[: n_landmarks // 2].to_pylist()
    positions, windows = find_candidate_windows(sentences.words, suspects.to_pylist())
    clean_windows = windows.filter(
        np.isin(offsets_to_segment_ids(sentences.bounds)[positions], clean_ids)
    ).unique()[:fit_sentences]
    for _ in range(_FIT_PASSES):
        release_freed_memory()
        landmarks = Landmarks(
            kernel,
            (*vocabulary.take(landmark_codes).to_pylist(), *obfuscated_landmarks),
        )
        whitening = landmarks.whitening()
        clean_words = pa.concat_arrays([vocabulary.take(negative_codes), clean_windows])
        examples = (positives, obfuscated), (negatives, clean_words)
        weights, bias = _solve_primal_svm(
            _build_signed_features(sentences, *examples, landmarks, whitening)
        )
        svm = SentenceSVM(landmarks, tuple(whitening @ weights), bias)
        svm = replace(
            svm,
            insults=tuple(suspects.filter(svm.pulls(suspects) + bias > 0).to_pylist()),
        )

        contributions = svm.pulls(vocabulary)
        margins = svm.margins(sentences, contributions)
        word_loss = n_clean * np.maximum(contributions, 0) ** 2
        negative_codes = np.union1d(
            negative_codes, _top_positive_indices(word_loss, fit_sentences // 2)
        )
        word_loss[landmark_codes] = 0
        landmark_codes = np.append(
            landmark_codes,
            _top_positive_indices(word_loss, n_landmarks // 4 // (_FIT_PASSES - 1)),
        )
        negatives = np.union1d(
            negatives,
            clean_ids[
                _top_positive_indices(margins[clean_ids] + 1, fit_sentences // 2)
            ],
        )
    return svm, margins


def _sample_obfuscated_words(
    vocabulary: pa.Array, counts: np.ndarray, n: int, rng: np.random.Generator
) -> pa.Array:
    """Sample ``n`` words weighted by count, inserting one random letter into each and a second into two thirds."""

    def insert_letter(word: str) -> str:
        position = rng.integers(len(word) + 1)
        return (
            word[:position]
            + ascii_lowercase[rng.integers(len(ascii_lowercase))]
            + word[position:]
        )

    words = map(
        insert_letter,
        vocabulary.take(
            rng.choice(len(counts), n, p=counts / counts.sum())
        ).to_pylist(),
    )
    return pa.array(
        [insert_letter(word) if i % 3 else word for i, word in enumerate(words)]
    )


def _solve_primal_svm(
    signed_features: np.ndarray, cost: float = 10.0
) -> tuple[np.ndarray, float]:
    """Fit weights and bias under the squared hinge loss, using Newton's method in the primal (Chapelle, 2007)."""
    solution = np.zeros(signed_features.shape[1])
    step = np.ones_like(solution)

    def compute_slack(candidate: np.ndarray) -> np.ndarray:
        return np.maximum(1 - signed_features @ candidate.astype(np.float32), 0).astype(
            float
        )

    def compute_loss(candidate: np.ndarray) -> float:
        return candidate @ candidate + cost * np.sum(compute_slack(candidate) ** 2)

    def solve_active_set(is_support: np.ndarray) -> np.ndarray:
        support = signed_features if is_support.all() else signed_features[is_support]
        return np.linalg.solve(
            support.T @ support + np.eye(len(solution)) / cost, support.sum(axis=0)
        )

    while np.abs(step).max() > 1e-3:
        step = solve_active_set(compute_slack(solution) > 0) - solution
        while compute_loss(solution + step) > compute_loss(solution):
            step /= 2
        solution += step
    return solution[:-1], float(solution[-1])


def _build_signed_features(
    sentences: Sentences,
    toxic: tuple[np.ndarray, pa.Array],
    clean: tuple[np.ndarray, pa.Array],
    landmarks: Landmarks,
    whitening: np.ndarray,
) -> np.ndarray:
    """Build Nyström features and a bias column for each class's sentences and single words, negating clean rows."""
    n_toxic, n_clean = (
        len(sentence_ids) + len(single_words)
        for sentence_ids, single_words in (toxic, clean)
    )
    features = np.empty((n_toxic + n_clean, whitening.shape[1] + 1), np.float32)
    for examples, block in (
        (toxic, features[:n_toxic, :-1]),
        (clean, features[n_toxic:, :-1]),
    ):
        np.matmul(
            _compute_kernel_rows(sentences, *examples, landmarks),
            whitening.astype(np.float32),
            out=block,
        )
    features[:, -1] = 1
    features[n_toxic:] *= -1
    release_freed_memory()
    return features


def _compute_kernel_rows(
    sentences: Sentences,
    sentence_ids: np.ndarray,
    single_words: pa.Array,
    landmarks: Landmarks,
) -> np.ndarray:
    """Compute the kernel against each landmark for the selected sentences, followed by the single-word examples."""

    def compute_word_kernels(words: pa.Array) -> np.ndarray:
        word_rows = chain.from_iterable(landmarks.similarities(words))
        return np.fromiter(word_rows, (np.float32, (len(landmarks.words),)), len(words))

    def compute_sentence_kernels(batch: np.ndarray) -> np.ndarray:
        sizes = np.diff(sentences.bounds)[batch]
        unique_codes, codes = np.unique_inverse(
            sentences.words.codes[concat_ranges(sentences.bounds[batch], sizes)]
        )
        word_kernels = compute_word_kernels(
            sentences.words.vocabulary.take(unique_codes)
        )
        starts = sizes_to_offsets(sizes)[:-1]
        sums = np.zeros((len(batch), len(landmarks.words)), np.float32)
        for position in range(sizes.max()):
            sums[sizes > position] += word_kernels[
                codes[starts[sizes > position] + position]
            ]
        return sums

    kernel_rows = np.empty(
        (len(sentence_ids) + len(single_words), len(landmarks.words)), np.float32
    )
    for start in range(0, len(sentence_ids), _POINT_BATCH_SIZE):
        batch = sentence_ids[start : start + _POINT_BATCH_SIZE]
        kernel_rows[start : start + len(batch)] = compute_sentence_kernels(batch)
    kernel_rows[len(sentence_ids) :] = compute_word_kernels(single_words)
    release_freed_memory()
    return kernel_rows


def _flag_suspect_words(words: Words, labels: np.ndarray) -> np.ndarray:
    """Return a mask of the vocabulary entries that contain a character n-gram associated with toxic texts.

    A word is counted once per distinct context, so near-duplicates and repetition have little effect.
    """
    gains = np.zeros(len(words.vocabulary))
    in_toxic_text = np.repeat(labels == 1, np.diff(words.bounds))
    if in_toxic_text.all() or not in_toxic_text.any():
        return gains > 0
    context_counts = _count_distinct_contexts(words, in_toxic_text, ~in_toxic_text)
    prior = context_counts[0].sum() / (
        context_counts[0].sum() + context_counts[1].sum()
    )
    for word_codes, ngram_ids in _iter_char_ngrams(words.vocabulary):
        n_toxic, n_clean = (
            np.bincount(ngram_ids, counts[word_codes]) + 1e-9
            for counts in context_counts
        )
        toxic_lift = n_toxic / (n_toxic + n_clean) / prior
        clean_lift = n_clean / (n_toxic + n_clean) / (1 - prior)
        gain = (n_toxic * np.log(toxic_lift) + n_clean * np.log(clean_lift)) * (
            toxic_lift >= _MIN_ODDS_RATIO * clean_lift
        )
        np.maximum.at(gains, word_codes, gain[ngram_ids])
    return gains > min(_MIN_GAIN, gains.max() / 2)


def _count_distinct_contexts(words: Words, *masks: np.ndarray) -> list[np.ndarray]:
    """For each word mask, count the distinct contexts (neighbouring words) of each vocabulary entry."""
    contexts = window_hashes(np.pad(words.hashes(), (2, 1)), 4)
    return [
        np.bincount(
            words.codes[mask][np.unique(contexts[mask], return_index=True)[1]],
            minlength=len(words.vocabulary),
        )
        for mask in masks
    ]


def _iter_char_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word codes and partition-local n-gram ids per hash partition. Equal n-grams share a partition."""
    characters, offsets = encode_with_boundary_markers(vocabulary)
    for width in _CHAR_NGRAM_SIZES:
        starts, word_offsets = window_starts(offsets, width)
        hashes = window_hashes(characters, width)[starts]
        for partition in range(_NGRAM_PARTITIONS):
            indices = np.flatnonzero(hashes % _NGRAM_PARTITIONS == partition)
            yield np.searchsorted(
                word_offsets, indices, side="right"
            ) - 1, np.unique_inverse(hashes[indices])[1]


def _compute_calibration_features(
    sentences: Sentences, margins: np.ndarray
) -> np.ndarray:
    """Return each text's total sentence score, normalized by length and by its square root, on a log scale.

    Spurious matches accumulate, so an unnormalized total would flag any sufficiently long text. Each feature is at
    least the value that the text's most toxic passage would have on its own.
    """

    def normalize(total_score: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        length = 1 + n_words / 100
        return np.log1p(
            np.column_stack([total_score / length, total_score / np.sqrt(length)])
        )

    scores = np.clip(margins + 0.5, 0, 2)
    n_words = np.diff(sentences.words.bounds)
    return np.maximum(
        normalize(segment_sum(scores, sentences.by_text()), n_words),
        normalize(
            _max_passage_score(sentences, scores), np.minimum(n_words, _PASSAGE_WORDS)
        ),
    )


def _max_passage_score(sentences: Sentences, scores: np.ndarray) -> np.ndarray:
    """Return each text's maximum total score of sentences starting within a window of ``_PASSAGE_WORDS`` words."""
    offsets = sentences.by_text()
    starts = np.flatnonzero(scores)
    text_ids = offsets_to_segment_ids(offsets)[starts]
    ends = np.minimum(
        np.searchsorted(sentences.bounds, sentences.bounds[starts] + _PASSAGE_WORDS),
        offsets[text_ids + 1],
    )
    totals = np.add.reduceat(
        np.append(scores, 0), np.column_stack([starts, ends]).ravel()
    )[::2]
    max_scores = np.zeros(len(offsets) - 1)
    np.maximum.at(max_scores, text_ids, totals)
    return max_scores


def _join_spaced_letters(words: Words) -> Words:
    """Replace the first letter in each run of spaced-out letters with the joined word."""
    is_single = (pc.utf8_length(words.vocabulary).to_numpy() == 1)[words.codes]
    run_offsets = find_run_offsets(is_single, offsets_to_segment_ids(words.bounds))
    spaced_runs = np.flatnonzero(
        is_single[run_offsets[:-1]] & (np.diff(run_offsets) >= _MIN_SPACED_LETTERS)
    )
    starts = run_offsets[spaced_runs]
    sizes = np.diff(run_offsets)[spaced_runs]
    letters = pa.LargeListArray.from_arrays(
        sizes_to_offsets(sizes),
        words.vocabulary.take(words.codes[concat_ranges(starts, sizes)]),
    )
    joined = pc.binary_join(letters, pa.scalar("", words.vocabulary.type))
    merged = pa.concat_arrays([words.vocabulary, joined]).dictionary_encode()
    codes = words.codes.copy()
    codes[starts] = merged.indices.to_numpy()[len(words.vocabulary) :]
    return Words(merged.dictionary, codes, words.bounds)


def _top_positive_indices(values: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of up to ``n`` largest positive values."""
    indices = np.argsort(-values, kind="stable")[:n]
    return indices[values[indices] > 0]


def _get_contribution_cache(machine: SentenceSVM) -> WordCache:
    return WordCache(lambda words: pa.array(machine.pulls(words)))
