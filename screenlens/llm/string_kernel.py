"""Gap-weighted subsequence kernel for words (Lodhi et al., "Text classification using string kernels", 2002).

Two words are similar if they share character subsequences, which need not be contiguous. A word with a repeated,
deleted or inserted letter therefore stays close to its standard spelling.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa

from screenlens.llm.ragged import (
    sizes_to_offsets,
    find_run_offsets,
    iter_chunk_ranges,
    offsets_to_segment_ids,
    concat_ranges,
)
from screenlens.llm.words import chain

# Each subsequence occurrence is packed into a 32-bit key: word index, subsequence hash and gap count.
_WORD_BITS, _FEATURE_BITS, _GAP_BITS = 10, 20, 2

# Spelling variants share most of their features, so a chunk of 1,024 can produce millions of landmark matches.
_MATCH_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class SubsequenceKernel:
    """Counts shared subsequences of the given ``lengths`` that skip at most ``max_gaps`` characters (maximum 3).

    Each skipped character multiplies the weight by ``decay``. The result is normalised so that self-similarity is 1,
    then raised to the power ``degree`` so that many weak similarities do not add up to a strong one.
    """

    lengths: tuple[int, ...] = (3, 4)
    max_gaps: int = 2
    decay: float = 0.6
    degree: int = 2

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse unit vectors of hashed subsequences for up to 1,024 words as (word ids, features, weights)."""
        code_points, offsets = encode_with_boundary_markers(words)
        word_ids = offsets_to_segment_ids(offsets)
        remaining_chars = offsets[word_ids + 1] - np.arange(len(word_ids))
        word_keys = word_ids.astype(np.uint32) << (_FEATURE_BITS + _GAP_BITS)
        keys = []
        for length in self.lengths:
            for shifts in combinations(range(1, length + self.max_gaps), length - 1):
                hashes = code_points
                for shift in shifts:
                    hashes = chain(hashes, np.roll(code_points, -shift))
                features = (chain(hashes, np.uint64(0)) >> (64 - _FEATURE_BITS)).astype(
                    np.uint32
                )
                keys.append(
                    (word_keys | features << _GAP_BITS | shifts[-1] + 1 - length)[
                        remaining_chars > shifts[-1]
                    ]
                )
        keys = np.sort(np.concatenate(keys))
        run_starts = find_run_offsets(keys >> _GAP_BITS)[:-1]
        gap_weights = np.float32(self.decay) ** np.arange(
            1 << _GAP_BITS, dtype=np.float32
        )
        weights = np.add.reduceat(gap_weights[keys & (1 << _GAP_BITS) - 1], run_starts)
        word_ids, features = np.divmod(
            (keys[run_starts] >> _GAP_BITS).astype(np.intp), 1 << _FEATURE_BITS
        )
        return (
            word_ids,
            features,
            weights / np.sqrt(np.bincount(word_ids, weights * weights))[word_ids],
        )


@dataclass(frozen=True)
class Landmarks:
    """Reference words used to approximate the full kernel matrix (the Nystroem method)."""

    kernel: SubsequenceKernel
    words: tuple[str, ...]

    def similarities(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in chunks of rows."""
        feature_offsets, landmark_ids, landmark_weights = self._by_feature
        for chunk_start in range(0, len(words), 1 << _WORD_BITS):
            chunk = words[chunk_start : chunk_start + (1 << _WORD_BITS)]
            word_ids, features, weights = self.kernel.features(chunk)
            posting_starts = feature_offsets[features]
            posting_sizes = feature_offsets[features + 1] - posting_starts
            matched_indices = np.flatnonzero(posting_sizes)
            word_offsets = np.searchsorted(
                word_ids[matched_indices], np.arange(len(chunk) + 1)
            )
            scores = np.empty((len(chunk), len(self.words)))
            for start, end in iter_chunk_ranges(
                sizes_to_offsets(posting_sizes[matched_indices])[word_offsets],
                _MATCH_BATCH_SIZE,
            ):
                batch = matched_indices[word_offsets[start] : word_offsets[end]]
                postings = concat_ranges(posting_starts[batch], posting_sizes[batch])
                flat_indices = (
                    np.repeat(
                        (word_ids[batch] - start) * len(self.words),
                        posting_sizes[batch],
                    )
                    + landmark_ids[postings]
                )
                products = (
                    np.repeat(weights[batch], posting_sizes[batch])
                    * landmark_weights[postings]
                )
                scores[start:end] = np.bincount(
                    flat_indices, products, (end - start) * len(self.words)
                ).reshape(end - start, -1)
            scores **= self.kernel.degree
            yield scores

    def whitening(self) -> np.ndarray:
        """Return the matrix that projects similarities to embeddings whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.concatenate(list(self.similarities(pa.array(self.words))))
        )
        return eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )

    @cached_property
    def _by_feature(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inverted index from features to landmarks, as (offsets, landmark ids, weights)."""
        if len(self.words) > 1 << _WORD_BITS:
            raise ValueError(f"There can be {1 << _WORD_BITS} landmarks at most.")
        landmark_ids, features, weights = self.kernel.features(pa.array(self.words))
        order = np.argsort(features, kind="stable")
        offsets = sizes_to_offsets(
            np.bincount(features, minlength=1 << _FEATURE_BITS)
        ).astype(np.int32)
        return offsets, landmark_ids[order], weights[order]

    def __reduce__(self):
        return Landmarks, (self.kernel, self.words)


def encode_with_boundary_markers(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each word in ``^`` and ``$`` markers and return the concatenated code points and word offsets."""
    marked_words = [f"^{word}$" for word in words.to_numpy(zero_copy_only=False)]
    code_points = np.frombuffer("".join(marked_words).encode("utf-32-le"), "<u4")
    return code_points.astype(np.uint64), sizes_to_offsets(
        [len(word) for word in marked_words]
    )
