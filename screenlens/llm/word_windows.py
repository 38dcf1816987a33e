"""Candidate windows that span spaces, for detecting words obfuscated by splitting.

There are as many such windows as words, and few are duplicates, so running the kernel on all of them is too expensive.
Three cheap prefilters select those that could contain one of a few target words as a subsequence: first and last
byte, length, and character set.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from screenlens.llm.ragged import sizes_to_offsets, get_binary_buffers, concat_ranges
from screenlens.llm.words import Words

MAX_PIECES = 3
MAX_INSERTED_BYTES = 2


def find_candidate_windows(
    words: Words, targets: Sequence[str]
) -> tuple[np.ndarray, pa.Array]:
    """Return the start positions and joined text of runs of two to ``MAX_PIECES`` words that may contain a target."""
    run_starts = list(_iter_candidate_runs(words, targets))
    sep = pa.scalar("", words.vocabulary.type)
    windows = [
        pc.binary_join_element_wise(
            *(words.vocabulary.take(words.codes[starts + i]) for i in range(n_pieces)),
            sep
        )
        for n_pieces, starts in enumerate(run_starts, 2)
    ]
    return np.concatenate(run_starts), pa.concat_arrays(windows)


def _iter_candidate_runs(words: Words, targets: Sequence[str]) -> Iterator[np.ndarray]:
    first_bytes, last_bytes, target_sizes, target_bitsets = _compute_word_signatures(
        pa.array(targets, pa.string())
    )
    target_order = np.argsort(first_bytes << 8 | last_bytes)
    key_counts = np.bincount(first_bytes << 8 | last_bytes, minlength=1 << 16)
    offsets = sizes_to_offsets(key_counts)
    first_bytes, last_bytes, sizes, bitsets = _compute_word_signatures(words.vocabulary)
    start_keys = first_bytes[words.codes] << 8
    end_keys = last_bytes[words.codes]
    for n_extra in range(1, MAX_PIECES):
        keys = start_keys[:-n_extra] | end_keys[n_extra:]
        starts = np.flatnonzero((key_counts > 0)[keys])
        target_ids = target_order[
            concat_ranges(offsets[keys[starts]], key_counts[keys[starts]])
        ]
        starts = np.repeat(starts, key_counts[keys[starts]])
        piece_codes = words.codes[starts + np.arange(n_extra + 1)[:, None]]
        n_inserted = sizes[piece_codes].sum(axis=0) - target_sizes[target_ids]
        has_letters = (
            target_bitsets[target_ids] & ~np.bitwise_or.reduce(bitsets[piece_codes])
            == 0
        )
        starts = np.unique(
            starts[has_letters & (n_inserted >= 0) & (n_inserted <= MAX_INSERTED_BYTES)]
        )
        yield starts[
            starts + n_extra
            < words.bounds[np.searchsorted(words.bounds, starts, side="right")]
        ]


def _compute_word_signatures(words: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each word's first byte, last byte, byte length and byte bitset. Undefined for empty words."""
    data, offsets = get_binary_buffers(words)
    data = np.append(data, np.uint8(0))
    bitsets = np.bitwise_or.reduceat(np.uint64(1) << (data & 63), offsets)[:-1]
    return (
        data[offsets[:-1]].astype(np.uint16),
        data[offsets[1:] - 1],
        np.diff(offsets),
        bitsets,
    )
