"""Shingle sets and the MinHash half keys that tensored LSH banding combines into table keys."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from screenlens.llm.words import Words, chain, hash_strings, window_hashes

# Number of minhashes used for signatures and long LSH keys. Only sets that share a bucket need this many.
N_SIGNATURE_HASHES = 1024
SETS_PER_CHUNK = 128

_MAX_KEY_HASHES = 64
_SHINGLES_PER_STEP = 1024


@dataclass(frozen=True)
class Banding:
    """Tensored LSH banding with two collections of ``n_halves`` half keys, each of ``hashes_per_half`` minhashes.

    Each pair of a left and a right half forms one table key, so ``n_halves ** 2`` tables cost only
    ``2 * n_halves * hashes_per_half`` minhashes (Andoni and Indyk, E2LSH; Christiani, "Fast locality-sensitive hashing
    frameworks for approximate near neighbor search", 2019). Two sets collide if they share a half key on each side.
    """

    n_halves: int
    hashes_per_half: int

    @classmethod
    def for_similarity(
        cls, similarity: float, false_negative_rate: float, hashes_per_half: int = 4
    ) -> "Banding":
        """Return the smallest banding that stays within ``false_negative_rate`` for sets of exactly this similarity."""
        mismatch_prob = 1 - similarity**hashes_per_half
        return cls(
            (
                math.ceil(math.log(false_negative_rate / 2) / math.log(mismatch_prob))
                if mismatch_prob
                else 1
            ),
            hashes_per_half,
        )

    def half_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set: its left half keys, then its right ones. Each key is seeded with its position."""
        minhashes = compute_minhashes(sets, 2 * self.n_halves * self.hashes_per_half)
        grouped = minhashes.reshape(len(sets), 2 * self.n_halves, self.hashes_per_half)
        half_ids = np.broadcast_to(
            np.arange(1, 2 * self.n_halves + 1, dtype=np.uint64), grouped.shape[:2]
        )
        return reduce(chain, np.moveaxis(grouped, 2, 0), half_ids)


def compute_minhashes(sets: list[np.ndarray], n_hashes: int) -> np.ndarray:
    """Return one row per set with its minimum shingle hash under each of ``n_hashes`` permutations."""
    minhashes = np.full((len(sets), n_hashes), np.iinfo(np.uint32).max, np.uint32)
    multipliers = _get_hash_multipliers(n_hashes)
    for row, shingles in zip(minhashes, sets):
        for start in range(0, len(shingles), _SHINGLES_PER_STEP):
            permuted = multipliers * (
                shingles[start : start + _SHINGLES_PER_STEP].astype(np.uint32) | 1
            )
            np.minimum(row, permuted.min(axis=1), out=row)
    return minhashes.astype(np.uint64)


def compute_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Pack each set's ``N_SIGNATURE_HASHES`` 1-bit minhashes into a row of 64-bit words (Li and König, 2010)."""
    minhash_chunks = (
        compute_minhashes(sets[start : start + SETS_PER_CHUNK], N_SIGNATURE_HASHES)
        for start in range(0, len(sets), SETS_PER_CHUNK)
    )
    return np.concatenate(
        [
            np.packbits(chain(chunk, np.uint64(0)) >> 63 == 1, axis=1)
            for chunk in minhash_chunks
        ]
    ).view(np.int64)


def max_differing_bits(similarity: float, false_negative_rate: float) -> int:
    """Return the signature Hamming distance exceeded at this similarity with probability <= ``false_negative_rate``."""
    return (
        int(
            np.sum(
                np.cumsum(_binomial_pmf((1 - similarity) / 2)[::-1])
                > false_negative_rate
            )
        )
        - 1
    )


def compute_long_lsh_keys(
    minhashes: np.ndarray, similarity: float, false_negative_rate: float, n_tables: int
) -> np.ndarray:
    """Hash each row of ``N_SIGNATURE_HASHES`` minhashes to a key per table, as long as ``false_negative_rate`` allows.

    As in tensored banding, all tables share one small pool of hashes. Here each table samples its own hashes from it,
    which needs far fewer tables for long keys (Dahlgaard, Knudsen and Thorup, "Fast similarity sketching", 2017).
    """
    pmf = _binomial_pmf(similarity)
    match_fractions = np.arange(N_SIGNATURE_HASHES + 1) / N_SIGNATURE_HASHES
    valid_lengths = (
        n
        for n in range(_MAX_KEY_HASHES, 0, -1)
        if pmf @ (1 - match_fractions**n) ** n_tables <= false_negative_rate
    )
    hash_indices = np.random.RandomState(n_tables).randint(
        N_SIGNATURE_HASHES, size=(next(valid_lengths, 1), n_tables)
    )
    table_ids = np.broadcast_to(
        np.arange(n_tables, dtype=np.uint64), (len(minhashes), n_tables)
    )
    return reduce(chain, (minhashes[:, indices] for indices in hash_indices), table_ids)


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct ``width``-word shingles, ASCII-lowercased, as sorted 64-bit hashes.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    words = Words.split(pc.ascii_lower(texts))
    hashes = words.hashes()
    windows = window_hashes(hashes, width)
    for start, end in pairwise(words.bounds):
        if end - start < width:
            yield window_hashes(hashes[start:end], max(end - start, 1))
        else:
            shingles = np.sort(windows[start : end - width + 1])
            yield shingles[np.append(True, shingles[1:] != shingles[:-1])]


@cache
def _get_hash_multipliers(n_hashes: int) -> np.ndarray:
    return (
        hash_strings(pa.array([f"minhash {i}" for i in range(n_hashes)])).astype(
            np.uint32
        )
        | 1
    )[:, None]


@cache
def _binomial_pmf(chance: float) -> np.ndarray:
    """Return the binomial PMF for ``N_SIGNATURE_HASHES`` trials with success probability ``chance``."""
    return reduce(np.convolve, [[1 - chance, chance]] * N_SIGNATURE_HASHES)
