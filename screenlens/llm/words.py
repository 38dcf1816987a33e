"""Dictionary-encoded words for batches of texts, so work is done once per distinct word instead of per occurrence."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from screenlens.llm.ragged import sizes_to_offsets, concat_ranges

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Tokenized texts, where text ``i`` consists of the words ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace: spaces and the control characters from tab to carriage return."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        words = cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            sizes_to_offsets(tokens.value_lengths().to_numpy()),
        )
        return words._without(pc.index(encoded.dictionary, "").as_py())

    def respelled(self, replacements: pa.Array) -> "Words":
        """Replace each vocabulary entry, splitting replacements that contain spaces and dropping blank ones."""
        tokens = Words.split(replacements)
        sizes = np.diff(tokens.bounds)
        if sizes.max(initial=0) <= 1:
            code_map = np.full(len(sizes), -1, np.int32)
            code_map[sizes == 1] = tokens.codes
            return Words(tokens.vocabulary, code_map[self.codes], self.bounds)._without(
                -1
            )
        sizes = sizes[self.codes]
        codes = tokens.codes[concat_ranges(tokens.bounds[self.codes], sizes)]
        return Words(tokens.vocabulary, codes, sizes_to_offsets(sizes)[self.bounds])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word occurrence."""
        return hash_strings(self.vocabulary)[self.codes]

    def _without(self, code: int) -> "Words":
        indices = np.flatnonzero(self.codes == code)
        return Words(
            self.vocabulary,
            np.delete(self.codes, indices),
            self.bounds - np.searchsorted(indices, self.bounds),
        )


class WordCache:
    """Caches the results of an expensive per-word function across batches, for up to ``max_words`` words."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_words: int = 1_500_000
    ):
        self._compute = compute
        self._max_words = max_words
        self._words = pa.array([], pa.large_string())
        self._values = compute(self._words)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        """Return the value for each of ``distinct_words``, computing only the cache misses."""
        distinct_words = distinct_words.cast(pa.large_string())
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = distinct_words.take(misses)
        words = pa.concat_arrays([self._words, new_words])
        values = pa.concat_arrays([self._values, self._compute(new_words)])
        # Frequent words tend to appear early, so retain the older half when the cache overflows.
        n_retained = (
            len(words) if len(words) <= self._max_words else self._max_words // 2
        )
        self._words, self._values = words[:n_retained], values[:n_retained]
        return values.take(cache_indices)


def replace_in_mixed_words(
    words: pa.Array, replacements: Mapping[str, str]
) -> pa.Array:
    """Apply regex replacements to words that contain non-letters. Skipping the rest saves most of the work."""
    is_mixed = pc.invert(pc.utf8_is_alpha(words))
    mixed = words.filter(is_mixed)
    for pattern, replacement in replacements.items():
        mixed = pc.replace_substring_regex(mixed, pattern, replacement)
    return pc.replace_with_mask(words, is_mixed, mixed)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def chain(earlier: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the hash of the next element to hash the extended sequence."""
    combined = earlier * _ODD_MULTIPLIER
    combined ^= combined >> np.uint64(29)
    combined += following
    return combined


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete sliding window of ``width`` elements."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:n_windows]
    for offset in range(1, width):
        windows = chain(windows, hashes[offset : offset + n_windows])
    return windows


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of windows that fit within one text, and the offsets that group them by text."""
    sizes = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], sizes), sizes_to_offsets(sizes)
