"""A text quality classifier that compares compressed sizes under dictionaries trained on good and on bad texts."""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from screenlens.llm.corpus import map_texts, select_texts
from screenlens.llm.labelled import MAX_TEXT_SHARE, Calibration, draw_sample
from screenlens.llm.ragged import (
    to_binary_array,
    sizes_to_offsets,
    get_binary_buffers,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sum,
)

_LEVEL = 3

# Texts are compressed in chunks of at most this size. Further into a frame, zstandard matches a text against its own
# beginning, and the dictionaries stop making a difference.
_CHUNK_BYTES = 3 << 10

# Smooth each text's features with a prior of this many baseline bytes, so short texts do not get extreme scores.
_PRIOR_BYTES = 128

# Every nth text of each label is held out of dictionary training, so that calibration uses unseen texts.
_CALIBRATION_STRIDE = 2

# Labelled samples rarely contain random characters, so calibration adds synthetic negatives at this relative weight.
_NOISE_WEIGHT = 0.05
_NOISE_ALPHABETS = (
    string.digits,
    string.hexdigits,
    string.ascii_lowercase + " ",
    string.ascii_letters + string.digits,
)


class _Sizes(NamedTuple):
    """Byte sizes per text: uncompressed, compressed in chunks with each dictionary, and unchunked with the good one."""

    plain: np.ndarray
    with_good: np.ndarray
    with_bad: np.ndarray
    uncut: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, good_dict: bytes, bad_dict: bytes) -> "_Sizes":
        chunks, offsets = _pieces(texts)
        with_good, with_bad = (
            segment_sum(_compute_compressed_sizes(chunks, dictionary), offsets)
            for dictionary in (good_dict, bad_dict)
        )
        encoded = texts.cast(pa.large_binary()).to_pylist()
        unchunked = with_good.copy()
        multi_chunk_rows = np.flatnonzero(np.diff(offsets) > 1)
        unchunked[multi_chunk_rows] = _compute_compressed_sizes(
            [encoded[row] for row in multi_chunk_rows], good_dict
        )
        return cls(
            np.array([len(text) for text in encoded]), with_good, with_bad, unchunked
        )


class _Usual(NamedTuple):
    """Baseline over all good texts: the good dictionary's ``saving`` over the bad, and the compression ``ratio``."""

    saving: float = 0.0
    ratio: float = 1.0

    @classmethod
    def of(cls, sizes: _Sizes, is_good: np.ndarray) -> "_Usual":
        uncompressed, with_good, with_bad, unchunked = (
            values[is_good].sum() for values in sizes
        )
        return cls(
            (with_bad - with_good) / (with_bad + with_good),
            unchunked / max(uncompressed, 1),
        )

    def figures(self, sizes: _Sizes) -> np.ndarray:
        """Return features per text: relative saving, and the ratio's log deviation below and above the baseline.

        The saving is normalized by the sum of both compressed sizes. A ratio below the baseline indicates repetitive
        text, whose few distinct words may happen to match the good dictionary. A ratio above it indicates noise.
        """
        bytes_saved = sizes.with_bad - sizes.with_good + _PRIOR_BYTES * self.saving
        ratio = (sizes.uncut + _PRIOR_BYTES * self.ratio) / (sizes.plain + _PRIOR_BYTES)
        log_deviation = np.log(ratio / self.ratio)
        saving = bytes_saved / (sizes.with_bad + sizes.with_good + _PRIOR_BYTES)
        return np.column_stack(
            [saving, np.minimum(log_deviation, 0), np.maximum(log_deviation, 0)]
        )


@dataclass(frozen=True)
class QualityModel:
    """The two zstandard dictionaries, and the calibration that maps their compressed sizes to a probability."""

    good: bytes
    bad: bytes
    calibration: Calibration
    usual: _Usual = _Usual()

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is good."""
        sizes = _Sizes.of(texts, self.good, self.bad)
        return self.calibration(self.usual.figures(sizes)) * (
            sizes.plain > 0 if self.good else 1
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 12 << 20,
    dictionary_bytes: int = 256 << 10,
    max_text_share: float = MAX_TEXT_SHARE,
) -> QualityModel:
    """Train a model on the documents whose ``label`` in ``labels`` is 1 (good) or 0 (bad).

    Samples at most ``max_rows`` texts and ``max_bytes`` bytes per label, excluding any text larger than
    ``max_text_share`` of that budget (768 KB by default); see ``draw_sample``. If either label has fewer than two
    texts, every score falls back to the smoothed fraction of good labels.
    """
    sample = draw_sample(docs, labels, max_rows, max_bytes, max_text_share)
    bad_rows, good_rows = (np.flatnonzero(sample.labels == label) for label in (0, 1))
    if min(len(bad_rows), len(good_rows)) < _CALIBRATION_STRIDE:
        return QualityModel(
            b"",
            b"",
            Calibration(
                np.zeros(3), np.log((len(good_rows) + 1) / (len(bad_rows) + 1))
            ),
        )

    holdout = np.concatenate(
        [bad_rows[::_CALIBRATION_STRIDE], good_rows[::_CALIBRATION_STRIDE]]
    )
    good_dict, bad_dict = (
        _train_dictionary(
            sample.texts.take(np.setdiff1d(rows, holdout)), dictionary_bytes
        )
        for rows in (good_rows, bad_rows)
    )
    noise = _generate_noise_texts().cast(sample.texts.type)
    sizes = _Sizes.of(
        pa.concat_arrays([sample.texts.take(holdout), noise]), good_dict, bad_dict
    )
    targets = np.append(sample.labels[holdout], np.zeros(len(noise)))
    weights = np.append(
        sample.weights[holdout],
        np.full(len(noise), _NOISE_WEIGHT * len(holdout) / len(noise)),
    )
    baseline = _Usual.of(sizes, targets == 1)
    return QualityModel(
        good_dict,
        bad_dict,
        Calibration.fit(baseline.figures(sizes), targets, weights),
        baseline,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability from 0 to 1 that its text is good.

    Null or empty text scores 0, unless the model had too little training data. Long texts are compressed in consecutive
    chunks without truncation, and identical texts get identical scores. Duplicate rows and null ids are scored as
    usual, empty input produces empty output, and columns other than ``doc_id`` and ``text`` are ignored. Requires no
    shuffle.
    """
    return map_texts(
        select_texts(docs),
        lambda batch: [batch["doc_id"], model.scores(batch["text"])],
        "doc_id BIGINT, score DOUBLE",
    )


def _generate_noise_texts() -> pa.Array:
    choice = np.random.default_rng(0).choice
    sizes = range(500, 5000, 500)
    return pa.array(
        [
            "".join(choice(list(alphabet), size))
            for alphabet in _NOISE_ALPHABETS
            for size in sizes
        ]
    )


def _train_dictionary(texts: pa.Array, size: int) -> bytes:
    """Train a zstandard dictionary, falling back to the concatenated texts if there are too few to train on."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    try:
        return zstandard.train_dictionary(
            size, encoded, k=50, d=6, level=_LEVEL, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(encoded)[-size:]


def _pieces(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Split each text into evenly sized byte chunks, returned with per-text offsets. An empty text has one chunk."""
    data, byte_offsets = get_binary_buffers(texts)
    sizes = np.diff(byte_offsets)
    n_chunks = np.maximum(-(-sizes // _CHUNK_BYTES), 1)
    chunk_offsets = sizes_to_offsets(n_chunks)
    text_ids = offsets_to_segment_ids(chunk_offsets)
    starts = (
        byte_offsets[text_ids]
        + concat_ranges(0 * n_chunks, n_chunks) * sizes[text_ids] // n_chunks[text_ids]
    )
    return (
        to_binary_array(data, np.append(starts, len(data))).to_pylist(),
        chunk_offsets,
    )


def _compute_compressed_sizes(texts: list[bytes], dictionary: bytes) -> np.ndarray:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        level=_LEVEL, dict_data=zstd_dict, write_dict_id=False
    )
    return np.array([len(compressor.compress(text)) for text in texts], float)
