"""Encode text with a pretrained tokenizer. Each distinct word is tokenized once rather than per occurrence."""

import os
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, decoders, pre_tokenizers

from screenlens.llm.ragged import (
    to_binary_array,
    sizes_to_offsets,
    get_binary_buffers,
    iter_chunk_ranges,
)
from screenlens.llm.words import WordCache
from screenlens.llm.worker_memory import kept_between_tasks

# Bytes of text to encode per batch. Larger batches have a lower proportion of distinct words.
ENCODING_BYTES = 16 << 20

_TOKEN_ID_DTYPE = np.dtype("<u4")
_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_PROBE_TEXT = f"It's 1 of the  2,024 cases:\n \tcafé \u0301x ΟΔΟΣ   (in New York).\nSo-so,\n\nno . {_LATIN_LETTERS} "
_BYTES_PER_CALL = 1 << 12


@dataclass(frozen=True)
class TokenizerFile:
    """A ``tokenizers`` file readable by every executor, and its end-of-document token id.

    A relative ``path`` is resolved against ``TOKENIZER_DIR`` in the process that loads the file. Special token
    literals in a text are encoded as their special ids, as in the library, unless ``special_as_text`` is set.
    Each worker caches the ids of up to ``max_known_words`` words, with peak memory of about 80 bytes per word.
    """

    path: str
    end_id: int
    special_as_text: bool = False
    max_known_words: int = 1_500_000

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated little-endian uint32 token ids, with ``end_id`` after each text, and per-text offsets."""
        return kept_between_tasks(_Encoder, self).encode(texts)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, including special tokens."""
        return kept_between_tasks(_Encoder, self).decode(ids)

    def n_ids(self) -> int:
        """Return the largest id that ``encode`` can produce, plus one."""
        return (
            max(
                *kept_between_tasks(_Encoder, self).tokenizer.get_vocab().values(),
                self.end_id,
            )
            + 1
        )


class _Encoder:
    """Encodes word by word if that matches the tokenizer's output on a probe text; otherwise encodes whole texts."""

    def __init__(self, config: TokenizerFile):
        self.tokenizer = Tokenizer.from_file(
            os.path.join(os.environ.get("TOKENIZER_DIR", ""), config.path)
        )
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = config.special_as_text
        self._end = to_binary_array(
            np.array([config.end_id], _TOKEN_ID_DTYPE), np.array([0, 1])
        )
        self._spelling = {
            ord(character): self._as_model_sees(character)
            for character in f" {_LATIN_LETTERS}"
        }
        self._ids_of_words = WordCache(self._encode_words, config.max_known_words)

        probe = _PROBE_TEXT + "x".join(
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        self._by_word = True
        probe_ids = self.encode(pa.array([probe]))[0][:-1].tolist()
        self._by_word = (
            probe_ids == self.tokenizer.encode(probe, add_special_tokens=False).ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_binary_buffers(texts)
        is_boundary = (
            _find_word_starts(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        split_offsets = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, split_offsets).dictionary_encode()
        distinct_segments = segments.dictionary.cast(pa.large_string())
        encoded = (
            self._ids_of_words(distinct_segments)
            if self._by_word
            else self._encode_any(distinct_segments)
        )

        segment_offsets = np.searchsorted(split_offsets, text_offsets)
        dictionary_indices = np.insert(
            segments.indices.to_numpy(), segment_offsets[1:], len(encoded)
        )
        ids, byte_offsets = get_binary_buffers(
            pa.concat_arrays([encoded, self._end]).take(dictionary_indices)
        )
        return (
            ids.view(_TOKEN_ID_DTYPE),
            byte_offsets[segment_offsets + np.arange(len(segment_offsets))]
            // _TOKEN_ID_DTYPE.itemsize,
        )

    def decode(self, ids: np.ndarray) -> str:
        if not isinstance(self.tokenizer.decoder, decoders.ByteLevel):
            return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return (
            get_binary_buffers(self._token_bytes.take(ids))[0]
            .tobytes()
            .decode(errors="replace")
        )

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Raw bytes by token id. Byte-level vocabularies keep visible Latin-1 and map other bytes in order from U+0100."""
        char_to_byte = {
            char: ord(char)
            for char in pre_tokenizers.ByteLevel.alphabet()
            if ord(char) < 256
        }
        char_to_byte |= {
            chr(code): byte
            for code, byte in enumerate(
                sorted({*range(256)} - {*char_to_byte.values()}), 256
            )
        }
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        id_to_bytes = {
            token_id: (
                token.encode()
                if token_id in added_tokens
                else bytes(map(char_to_byte.get, token))
            )
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        return pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.large_binary(),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words. Latin-only words skip normalisation and pre-tokenization, which dominate tokenizer cost."""
        is_latin = pc.match_substring_regex(words, f"^ ?[{_LATIN_LETTERS}]+$").to_numpy(
            zero_copy_only=False
        )
        latin_indices = np.flatnonzero(is_latin)
        other_indices = np.flatnonzero(~is_latin)
        encoded = pa.concat_arrays(
            [
                self._encode_plain(words.take(latin_indices)),
                self._encode_any(words.take(other_indices)),
            ]
        )
        return encoded.take(
            np.argsort(np.concatenate([latin_indices, other_indices]), kind="stable")
        )

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        tokenize = self.tokenizer.model.tokenize
        translation_table = self._spelling
        ids, offsets = [], [0]
        for word in words.to_numpy(zero_copy_only=False):
            for token in tokenize(word.translate(translation_table)):
                ids.append(token.id)
            offsets.append(len(ids))
        return to_binary_array(np.array(ids, _TOKEN_ID_DTYPE), np.array(offsets))

    def _encode_any(self, strings: pa.Array) -> pa.Array:
        ids = [np.empty(0, _TOKEN_ID_DTYPE)]
        token_counts = np.zeros(len(strings), np.int64)
        for start, end in iter_chunk_ranges(
            get_binary_buffers(strings)[1], _BYTES_PER_CALL
        ):
            chunk = strings[start:end].to_numpy(zero_copy_only=False).tolist()
            encoding = self.tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, _TOKEN_ID_DTYPE))
            token_counts[start:end] = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(chunk)
            )
        return to_binary_array(np.concatenate(ids), sizes_to_offsets(token_counts))

    def _as_model_sees(self, text: str) -> str:
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        if self.tokenizer.pre_tokenizer is not None:
            text = "".join(
                piece
                for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
            )
        return text


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Flag offsets (including the end) that are boundaries for a tokenizer that splits words, numbers and punctuation.

    Boundaries occur at a space followed by non-whitespace, at punctuation or whitespace after a letter, and at a letter
    after a single newline. 0xC2 and 0xE1 to 0xE3 are the UTF-8 lead bytes of non-ASCII whitespace.
    """
    is_letter = (data | 0x20) - ord("a") < 26
    is_visible = (data > 0x20) & (data != 0xC2) & (data - 0xE1 > 2)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = (data[:-1] == ord(" ")) & is_visible[1:]
    is_word_start[1:-1] |= is_letter[:-1] & (data[1:] < ord("0"))
    is_word_start[2:-1] |= (
        (data[:-2] - 0x21 < 0x5E) & (data[1:-1] == ord("\n")) & is_letter[2:]
    )
    return is_word_start
